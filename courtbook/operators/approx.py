"""Approximate summaries that stay cheap at any size (HyperLogLog++ and quantile sketches).

Both sketches merge partially on the map side, so a hot game or season is
summarised without sending its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtbook.operators.stats import with_measures

QUANTILE_ACCURACY = 1000  # rank error at most n/1000


def approx_distinct_players(plays: DataFrame, schedule: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (team_id, player) per season among countable plays of scheduled games."""
    rows = with_measures(plays).where(F.col("countable")).join(schedule.select("game_id", "season_key"), "game_id")
    return rows.groupBy("season_key").agg(
        F.approx_count_distinct(F.xxhash64("team_id", "player"), rsd).cast("long").alias("players"))


def approx_points_quantiles(report_total: DataFrame, schedule: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of player points per game in each season (values that occur)."""
    rows = report_total.join(schedule.select("game_id", "season_key"), "game_id")
    agg = rows.groupBy("season_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("points", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return agg.select("season_key", "rows", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def approx_delivery_lag(play_feed: DataFrame) -> DataFrame:
    """Approximate p50/p95 of seconds between the first delivery of an event key and each delivery."""
    rows = play_feed.where(F.col("period").isNotNull())
    event = ["game_id", "period", "event_no"]
    first = rows.groupBy(*event).agg(F.min("received_at").alias("first"))
    rows = rows.join(first, event).withColumn("lag_s", (F.unix_micros("received_at") - F.unix_micros("first")) / 1_000_000.0)
    agg = rows.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag_s", [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
        F.max("lag_s").alias("max_lag_s"))
    return agg.select("game_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "max_lag_s")
