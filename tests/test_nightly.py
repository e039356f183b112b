"""The nightly update follows the feed and the pages day by day, in any number of runs."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from courtbook.operators import nightly
from courtbook.operators import plays as P
from courtbook.operators.reports import team_report
from courtbook.operators.schedule import local_date
from courtbook.plans.context import JobContext
from tests.compare import diff, spark_rows

EVENT = ["game_id", "period", "event_no"]


def _log_of(ctx, day):
    """The plays by event as a full build sees them at the end of a day."""
    feed = ctx.t.play_feed.where(local_date(F.col("received_at")) <= day)
    pages = ctx.t.game_pages.where(local_date(F.col("fetched_at")) <= day)
    return spark_rows(P.play_log(feed, pages, ctx.schedule))


def _plays(frame):
    return {tuple(row[c] for c in EVENT): tuple(None if v != v else v for v in (row[c] for c in nightly.COMPARED))
            for row in frame.to_dict("records")}


@pytest.fixture(scope="module")
def ctx(spark, data_root):
    return JobContext(spark, f"{data_root}/sf0.001")


def test_days_one_by_one_equal_full_builds(spark, ctx, tmp_path):
    days = sorted({row[0] for frame, at in ((ctx.t.play_feed, "received_at"), (ctx.t.game_pages, "fetched_at"))
                   for row in frame.select(local_date(F.col(at))).distinct().collect()})
    stops = [days[1], days[len(days) // 2], days[-1]]
    expected, before = {}, {}
    for day in days:
        after = _plays(_log_of(ctx, day))
        counts = defaultdict(Counter)
        for event in before.keys() | after.keys():
            kind = "added" if event not in before else "removed" if event not in after else "changed"
            if before.get(event) != after.get(event):
                counts[event[0]][kind] += 1
        expected |= {(day, game): (c["added"], c["changed"], c["removed"]) for game, c in counts.items()}
        before = after
    root = str(tmp_path / "store")
    for day in stops:
        for _ in range(2):  # repeating a run changes nothing
            nightly.update(spark, root, ctx.t.play_feed, ctx.t.game_pages, ctx.schedule, until=day)
        assert diff(_log_of(ctx, day), spark_rows(spark.read.parquet(f"{root}/plays"), P.PLAY_LOG_COLUMNS), P.PLAY_LOG_COLUMNS) == ""
    got = {(r.run_day, r.game_id): (r.added, r.changed, r.removed) for r in nightly.change_log(spark, root).collect()}
    assert got == expected
    report = team_report(ctx.plays, ordered=False)
    assert diff(spark_rows(report), spark_rows(spark.read.parquet(f"{root}/team_report"), report.columns), report.columns) == ""


def _message(number, text, at, period="1Q", event=1):
    return (number, "M2024RG1", period, event, text, "09:00", "", at)


def test_pages_give_way_to_the_first_message_and_a_stopped_run_is_repeated(spark, tmp_path, monkeypatch):
    # Made-up game: two plays on a page, then a feed that repeats one, corrects it and empties it.
    t = dt.datetime(2024, 1, 1, 10)
    day = dt.timedelta(days=1)
    from tests.test_pages import page
    pages = spark.createDataFrame([(1, "M2024RG1", "1Q", t, 200, page(date="2024.01.01", cells=[("Lee 스틸", "08:00", ""), ("Kim 스틸", "09:00", "")]))],
                                  "page_id long, game_id string, tab string, fetched_at timestamp, http_status int, html string")
    from courtbook.sources.tables import PLAY_FEED_SCHEMA
    feed = spark.createDataFrame([_message(1, "Kim 스틸", t + day), _message(2, "Kim 블록", t + 2 * day), _message(3, "", t + 3 * day),
                                  _message(4, "Kim 파울", t + 4 * day, period=None)], PLAY_FEED_SCHEMA)
    games = spark.createDataFrame([("M2024RG1", "M2024R", 1, t, 1, 2, "final", t, "v", False)],
                                  "game_id string, season_key string, game_no long, scheduled_at timestamp, home_team_id long, away_team_id long, "
                                  "status string, updated_at timestamp, venue string, has_ot boolean")
    from courtbook.operators.schedule import schedule_current
    root, schedule = str(tmp_path / "store"), schedule_current(games)
    nightly.update(spark, root, feed, pages, schedule, until=t.date())
    with monkeypatch.context() as patch:
        patch.setattr(nightly, "season_folder", lambda: 1 / 0)  # stops after the plays were replaced
        with pytest.raises(ZeroDivisionError):
            nightly.update(spark, root, feed, pages, schedule, until=t.date() + 2 * day)
    nightly.update(spark, root, feed, pages, schedule)
    got = {(r.run_day - t.date()).days: (r.added, r.changed, r.removed) for r in nightly.change_log(spark, root).collect()}
    assert got == {0: (2, 0, 0), 1: (0, 0, 1), 2: (0, 1, 0), 3: (0, 0, 1)}
    assert spark.read.parquet(f"{root}/plays").isEmpty()
