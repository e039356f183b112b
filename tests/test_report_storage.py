"""Results that depend on how games are stored: dates, seasons, large rosters, tied games."""

from pyspark.sql import functions as F

from courtbook.functions.clock import clock_seconds
from courtbook.operators.lineups import lineup_plus_minus
from courtbook.operators.reports import player_report, team_report
from courtbook.plans import jobs
from courtbook.plans.context import JobContext


def test_clock_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("09:00",), ("09:00\n",)], "clock string").select(clock_seconds(F.col("clock")))
    assert [row[0] for row in rows.collect()] == [540, None]


def test_a_game_with_several_dates_has_one_total_row(spark, data_root):
    plays = JobContext(spark, f"{data_root}/sf0.001").plays
    mixed = plays.withColumn("game_date", F.when(F.col("period") == "1Q", F.date_add("game_date", 1)).when(F.col("period") != "2Q", F.col("game_date")))
    for report, keys in ((team_report, ["game_id", "period", "team_id"]), (player_report, ["game_id", "period", "team_id", "player"])):
        rows = report(mixed, ordered=False, keep_date=True)
        assert rows.count() == rows.select(*keys).distinct().count() == report(plays, ordered=False).count()
        assert rows.groupBy("game_id").agg(F.count_distinct("game_date").alias("n")).where("n > 1").isEmpty()


def test_a_side_may_substitute_any_number_of_players(spark, data_root):
    plays = JobContext(spark, f"{data_root}/sf0.001", store_plays=True).plays
    before = sorted(map(str, lineup_plus_minus(plays).collect()))
    one = plays.where("side = 'home' and sub = 'IN'").limit(1)
    crowd = one.withColumn("player", F.explode(F.transform(F.sequence(F.lit(1), F.lit(130)), lambda k: F.concat(F.lit("~"), k.cast("string")))))
    crowded = plays.unionByName(crowd.withColumns({"game_id": F.lit("crowded"), "team_id": F.lit(1).cast("long")}))
    assert sorted(map(str, lineup_plus_minus(crowded).where("game_id != 'crowded'").collect())) == before


def test_a_named_player_and_range(spark, data_root):
    folder = f"{data_root}/sf0.001"
    name = jobs.player_range_totals(spark, folder).first()["player"]
    whole = jobs.player_range_totals(spark, folder, name).agg(F.sum("points")).first()[0]
    first = jobs.player_range_totals(spark, folder, name, end_q="1Q").agg(F.sum("points")).first()[0]
    assert 0 <= first <= whole
