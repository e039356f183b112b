"""The current schedule row of every game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

LOCAL_OFFSET_SECONDS = 9 * 3600  # game days are local days at UTC+9


def local_date(ts: Column) -> Column:
    """Calendar date of a timestamp at UTC+9, independent of the session time zone."""
    return F.date_from_unix_date(F.floor((F.unix_seconds(ts) + LOCAL_OFFSET_SECONDS) / 86400).cast("int"))


def schedule_current(games: DataFrame) -> DataFrame:
    """One row per game: the row with the largest ``updated_at``, its local game day, and
    whether an earlier row had the game postponed.

    A single aggregate with map-side partial aggregation, so a game re-issued
    many times costs no more than one row per map task in the shuffle.
    """
    cols = ["season_key", "game_no", "scheduled_at", "home_team_id", "away_team_id",
            "venue", "status", "has_ot"]
    agg = games.groupBy("game_id").agg(
        F.max_by(F.struct(*cols), F.col("updated_at")).alias("cur"),
        F.max("updated_at").alias("last_update"),
        F.min(F.when(F.col("status") == "postponed", F.col("updated_at"))).alias("first_postponed"),
    )
    return agg.select(
        "game_id",
        F.col("cur.season_key").alias("season_key"),
        F.col("cur.game_no").alias("game_no"),
        F.col("cur.scheduled_at").alias("scheduled_at"),
        local_date(F.col("cur.scheduled_at")).alias("game_date"),
        F.col("cur.home_team_id").alias("home_team_id"),
        F.col("cur.away_team_id").alias("away_team_id"),
        F.col("cur.venue").alias("venue"),
        F.col("cur.status").alias("status"),
        F.col("cur.has_ot").alias("has_ot"),
        F.coalesce(F.col("first_postponed") < F.col("last_update"), F.lit(False)).alias("postponed_before"),
    )


def game_manifest(seasons: DataFrame, schedule: DataFrame, game_pages: DataFrame, play_feed: DataFrame) -> DataFrame:
    """Every planned game id of every season (season key, 'G', game number 1..planned_games)
    with the sources that hold it: the schedule, stored pages, the feed."""
    planned = seasons.select("season_key", F.explode(F.sequence(F.lit(1), F.col("planned_games"))).alias("game_no"))
    planned = planned.withColumn("game_id", F.concat(F.col("season_key"), F.lit("G"), F.col("game_no").cast("string")))
    in_schedule = schedule.select("game_id", F.lit(True).alias("in_schedule"), "status")
    in_pages = game_pages.select("game_id").distinct().withColumn("has_pages", F.lit(True))
    in_feed = play_feed.select("game_id").distinct().withColumn("has_feed", F.lit(True))
    out = (planned.join(in_schedule, "game_id", "left").join(in_pages, "game_id", "left")
                  .join(in_feed, "game_id", "left"))
    return out.select("season_key", F.col("game_no").cast("long"), "game_id",
                      F.coalesce("in_schedule", F.lit(False)).alias("in_schedule"), "status",
                      F.coalesce("has_pages", F.lit(False)).alias("has_pages"),
                      F.coalesce("has_feed", F.lit(False)).alias("has_feed"))
