"""Stored outputs of a data folder, and reports of single games and seasons from them."""

import os
import re

from courtbook import cli
from courtbook.operators import reports as R
from courtbook.plans import jobs
from courtbook.plans.context import JobContext
from tests.compare import diff, spark_rows


def _same(expected, actual):
    return diff(spark_rows(expected), spark_rows(actual.select(*expected.columns)), expected.columns) == ""


def test_build_twice_then_report_from_the_store(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.001", str(tmp_path / "out")
    # One season is made complete, so that its table is published too.
    data = tmp_path / "data"
    data.mkdir()
    for name in ("play_feed", "game_pages", "games", "teams"):
        os.symlink(f"{folder}/{name}.parquet", data / f"{name}.parquet")
    table = jobs.season_box_table(spark, folder)
    season_key, rows = table.groupBy("season_key").count().orderBy("season_key").first()
    seasons = spark.read.parquet(f"{folder}/seasons.parquet").selectExpr(
        "* except (planned_games, dressed_per_side)", f"if(season_key = '{season_key}', 1, planned_games) as planned_games",
        f"if(season_key = '{season_key}', {rows // 2}, dressed_per_side) as dressed_per_side")
    seasons.write.parquet(str(data / "seasons.parquet"))
    for _ in range(2):
        cli.build(spark, str(data), out)
    ctx = JobContext(spark, folder)
    assert _same(ctx.plays, spark.read.parquet(f"{out}/plays"))
    assert _same(R.team_report(ctx.plays, ordered=False), spark.read.parquet(f"{out}/team_report"))
    assert _same(R.player_report(ctx.plays, ordered=False), spark.read.parquet(f"{out}/player_report"))
    stored = spark.read.parquet(f"{out}/season_table")
    assert stored.count() == rows and {r.season_key for r in stored.select("season_key").distinct().collect()} == {season_key}
    sheets = spark.read.option("header", True).csv(f"{out}/sheets")
    assert sheets.count() == ctx.plays.count()

    game = ctx.plays.orderBy("game_id").first()["game_id"]
    season = game.rsplit("G", 1)[0]
    one = jobs.game_book(spark, folder, game_id=game, plays=f"{out}/plays", sheets=str(tmp_path / "book"))
    assert _same(one, jobs.game_book(spark, folder, season_key=season, plays=f"{out}/plays").where(f"game_id = '{game}'"))
    players = R.player_report(ctx.plays, ordered=False).where(f"game_id = '{game}'")
    assert _same(players, one.where("player is not null"))
    teams = R.team_report(ctx.plays, ordered=False).where(f"game_id = '{game}'")
    assert _same(teams, one.where("player is null")) and one.where("player is null and (seconds is not null or plus_minus is not null)").isEmpty()
    assert spark.read.option("header", True).csv(str(tmp_path / "book")).count() == ctx.plays.where(f"game_id = '{game}'").count()
    assert jobs.game_book(spark, folder, game_id="none", plays=f"{out}/plays").isEmpty()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "play_feed.parquet" not in plan and "from_xml" not in plan and re.search(r"PartitionFilters: \[[^\]]*game_date", plan)


def test_without_a_choice_the_latest_game_is_reported(spark, data_root):
    folder = f"{data_root}/sf0.001"
    played = R.countable_plays(JobContext(spark, folder).plays).select("game_id").distinct()
    schedule = jobs.schedule_current(spark, folder).join(played, "game_id").collect()
    latest = max(schedule, key=lambda r: (r.scheduled_at, r.game_id)).game_id
    assert {r.game_id for r in jobs.game_book(spark, folder).collect()} == {latest}
