"""Possessions, pace and points per 100 possessions per team and game.

Possessions are estimated from the box score as field-goal attempts + 0.44 x
free-throw attempts - offensive rebounds + turnovers; a game's possessions are
the mean of both teams' estimates, and pace scales them to 40 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtbook import vocabulary as V
from courtbook.operators.stats import with_measures

FREE_THROW_WEIGHT = 0.44


def team_efficiency(plays: DataFrame) -> DataFrame:
    sheet = with_measures(plays).where(F.col("countable") & F.col("side").isNotNull())
    per_team = sheet.groupBy("game_id", "side").agg(
        F.first("team_id", ignorenulls=True).alias("team_id"),
        F.sum("points").cast("long").alias("points"),
        F.sum(F.col("fg_made") + F.col("fg_missed")).alias("fga"),
        F.sum(F.col("ft_made") + F.col("ft_missed")).alias("fta"),
        F.sum((F.col("action") == V.OFF_REBOUND).cast("int")).alias("oreb"),
        F.sum("turnovers").alias("tov"),
        F.max("period_no").alias("last_period"))
    per_team = per_team.withColumn(
        "possessions", F.col("fga") + FREE_THROW_WEIGHT * F.col("fta") - F.col("oreb") + F.col("tov"))
    w = Window.partitionBy("game_id")
    per_team = per_team.withColumns({
        "opp_points": F.sum("points").over(w) - F.col("points"),
        "game_possessions": F.avg("possessions").over(w),
        "minutes": F.lit(40) + F.greatest(F.max("last_period").over(w) - 4, F.lit(0)) * 5,
    })
    poss = F.col("game_possessions")
    return per_team.select(
        "game_id", "side", "team_id", "points", "opp_points",
        F.round("possessions", 2).alias("possessions"),
        F.round(F.when(poss > 0, 100.0 * F.col("points") / poss), 2).alias("offensive_rating"),
        F.round(F.when(poss > 0, 100.0 * F.col("opp_points") / poss), 2).alias("defensive_rating"),
        F.round(poss * 40.0 / F.col("minutes"), 2).alias("pace"))
