"""Jobs compared with DuckDB formulations over the same play log and tables."""

import os

import pytest

from courtbook.operators import reports as R
from courtbook.operators import timeline as TL
from courtbook.operators import audits as AU
from courtbook.plans.context import JobContext
from tests.compare import diff, duckdb_result, reference_sql, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    ctx = JobContext(spark, folder)
    ctx.__dict__["plays"] = ctx.plays.cache()
    plays = spark_rows(ctx.plays)
    return ctx, folder, plays


def _check(folder, name, df, views):
    sql = reference_sql("_countable") + reference_sql(name)
    expected = duckdb_result(folder, sql, views)
    assert diff(expected, spark_rows(df), list(df.columns)) == ""


def test_team_report(setup):
    ctx, folder, plays = setup
    _check(folder, "team_report", R.team_report(ctx.plays), {"plays": plays})


def test_playing_time(setup):
    ctx, folder, plays = setup
    _check(folder, "playing_time", R.playing_time(ctx.plays), {"plays": plays})


def test_scoring_by_minute(setup):
    ctx, folder, plays = setup
    _check(folder, "scoring_by_minute", TL.scoring_by_minute(ctx.plays), {"plays": plays})


def test_lead_changes(setup):
    ctx, folder, plays = setup
    timeline = TL.score_timeline(ctx.plays)
    _check(folder, "lead_changes", TL.lead_changes(timeline), {"plays": plays, "timeline": spark_rows(timeline)})


def test_audits(setup):
    ctx, folder, plays = setup
    _check(folder, "substitution_audit", AU.substitution_audit(ctx.plays), {"plays": plays})
    _check(folder, "clock_order_audit", AU.clock_order_audit(ctx.plays), {"plays": plays})


@pytest.mark.parametrize("name", ["schedule_current", "feed_to_plays", "latest_page_snapshots",
                                  "page_fetch_errors", "feed_redelivery_audit", "late_messages",
                                  "name_variants", "coverage_report"])
def test_raw_table_sql(spark, data_root, name):
    from courtbook.plans import jobs
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        df = getattr(jobs, name)(spark, folder)
        expected = duckdb_result(folder, reference_sql(name))
        assert diff(expected, spark_rows(df), list(df.columns)) == ""
