"""Plan shapes: report plans run inside the JVM, with no cartesian products and no single-partition windows."""

import os
import re

import pytest

from courtbook.operators import plays
from courtbook.plans import jobs
from courtbook.plans.context import JobContext
from courtbook.sources import pages

JOBS = ["team_report", "player_report", "plus_minus", "playing_time", "lineup_plus_minus", "score_timeline",
        "second_chance_points", "game_results", "team_standings", "player_range_totals", "assist_pairs",
        "feed_to_plays", "feed_redelivery_audit", "approx_delivery_lag", "player_on_off"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"Window \[.*\], \[\], \[", plan)
    assert "MapInArrow" not in plan


def test_feed_scan_prunes_and_pushes(spark, data_root):
    df = jobs.feed_to_plays(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(period)]" in plan


def test_page_scan_pushes_tab_filter(spark, data_root):
    df = jobs.game_headers(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[.*In\(tab, \[box\]\)", plan) or "EqualTo(tab,box)" in plan


@pytest.fixture
def small_shares(monkeypatch):
    """Shares so small that little data needs as many tasks as a large table."""
    monkeypatch.setattr(plays, "MESSAGES_PER_TASK", 100)
    monkeypatch.setattr(plays, "PAGES_PER_TASK", 10)


def test_tasks_grow_with_the_tables(spark, small_shares):
    tasks = [plays.play_tasks(spark.range(n)) for n in (10, 1_000, 20_000, 100_000, 300_000)]
    assert tasks == [4, 10, 200, 200, 300]


def test_wide_play_log_is_not_merged_into_few_tasks(spark, data_root, small_shares):
    folder = os.path.join(data_root, "sf0.001")
    t = JobContext(spark, folder).t
    tasks = plays.play_tasks(t.play_feed, t.game_pages)
    assert tasks > 4 and jobs.wide_play_log(spark, folder).rdd.getNumPartitions() == tasks


def test_stored_play_log_is_written_by_many_tasks(spark, data_root, small_shares):
    stored = JobContext(spark, os.path.join(data_root, "sf0.01"), store_plays=True).plays
    assert len(stored.inputFiles()) > 4


def test_corrections_share_games_among_many_tasks(spark, data_root, small_shares):
    folder = os.path.join(data_root, "sf0.001")
    tasks = plays.play_tasks(JobContext(spark, folder).t.play_feed)
    plan = jobs.postgame_corrections(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert tasks > 4 and len(re.findall(rf"hashpartitioning\(.*, {tasks}\), REPARTITION_BY_NUM", plan)) == 3


def test_snapshots_are_dealt_out_before_their_html_is_sorted(spark, monkeypatch):
    monkeypatch.setattr(pages, "SNAPSHOTS_PER_TASK", 10)
    rows = [(k, f"G{k % 30}", "1Q", k // 60, 200, f"<html>{k}</html>") for k in range(300)]
    stored = spark.createDataFrame(rows, "page_id long, game_id string, tab string, fetched_at int, http_status int, html string")
    chosen = pages.chosen_pages(stored, ["1Q"], spark.createDataFrame([("G0",)], "game_id string"))
    assert {row["page_id"]: row["html"] for row in chosen.collect()} == {k: f"<html>{k}</html>" for k in range(271, 300)}
    plan = pages.chosen_pages(stored, ["1Q"])._jdf.queryExecution().executedPlan().toString()
    exchange, *above = [line for line in reversed(plan.splitlines()) if re.search("Exchange|Sort", line)]
    assert re.search(r"hashpartitioning\(.*, 30\), REPARTITION_BY_NUM", exchange) and above
