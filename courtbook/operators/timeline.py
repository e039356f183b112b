"""Score flow of every game: running score, leads, runs, second chances and scoring by minute.

All windows are partitioned by ``game_id`` (a game holds a few hundred plays
after deduplication), so one shuffle by game serves every window of a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtbook import vocabulary as V
from courtbook.functions.clock import elapsed_seconds
from courtbook.operators.stats import with_measures


def score_timeline(plays: DataFrame) -> DataFrame:
    """Running score after every scoring countable play."""
    sheet = with_measures(plays).where(F.col("countable"))
    w = Window.partitionBy("game_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sheet = sheet.withColumns({
        "home_score": F.sum(F.when(F.col("side") == "home", F.col("points")).otherwise(0)).over(w).cast("long"),
        "away_score": F.sum(F.when(F.col("side") == "away", F.col("points")).otherwise(0)).over(w).cast("long"),
    })
    return (sheet.where(F.col("points") > 0)
                 .select("game_id", "seq", "period", "clock_s", "side", F.col("points").cast("int"),
                         "home_score", "away_score", (F.col("home_score") - F.col("away_score")).alias("lead")))


def lead_changes(timeline: DataFrame) -> DataFrame:
    """Lead changes (a new leader differing from the last earlier leader) and ties after the first row."""
    w = Window.partitionBy("game_id").orderBy("seq")
    leader = F.signum("lead")
    df = timeline.withColumn("_leader", F.when(leader != 0, leader))
    df = df.withColumn("_prev", F.last("_leader", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)))
    df = df.withColumn("_rn", F.row_number().over(w))
    return df.groupBy("game_id").agg(
        F.sum((F.col("_leader").isNotNull() & F.col("_prev").isNotNull()
               & (F.col("_leader") != F.col("_prev"))).cast("long")).alias("lead_changes"),
        F.sum(((F.col("lead") == 0) & (F.col("_rn") > 1)).cast("long")).alias("ties"),
    )


def largest_leads(timeline: DataFrame) -> DataFrame:
    """Each side's largest lead per game and the first seq where it was reached."""
    sides = timeline.select("game_id", "seq", F.explode(F.array(
        F.struct(F.lit("home").alias("side"), F.col("lead").alias("l")),
        F.struct(F.lit("away").alias("side"), (-F.col("lead")).alias("l")))).alias("x"))
    sides = sides.select("game_id", "seq", "x.side", "x.l")
    agg = sides.groupBy("game_id", "side").agg(
        F.greatest(F.max("l"), F.lit(0)).cast("long").alias("max_lead"),
        F.min(F.struct(F.negative("l"), "seq")).alias("_best"),
    )
    return agg.select("game_id", "side", "max_lead",
                      F.when(F.col("max_lead") > 0, F.col("_best.seq")).alias("at_seq"))


def scoring_runs(timeline: DataFrame) -> DataFrame:
    """The largest unanswered run per game (consecutive scoring rows by one side), ties to the earliest."""
    w = Window.partitionBy("game_id").orderBy("seq")
    df = timeline.withColumn("_new", F.coalesce(F.lag("side").over(w) != F.col("side"), F.lit(True)).cast("int"))
    df = df.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = df.groupBy("game_id", "_run").agg(
        F.first("side").alias("side"),
        F.sum("points").cast("long").alias("points"),
        F.min("seq").alias("start_seq"),
        F.max("seq").alias("end_seq"))
    best = runs.groupBy("game_id").agg(F.max(F.struct("points", F.negative("start_seq").alias("neg"),
                                                      "side", "start_seq", "end_seq")).alias("b"))
    return best.select("game_id", F.col("b.side").alias("side"), F.col("b.points").alias("points"),
                       F.col("b.start_seq").alias("start_seq"), F.col("b.end_seq").alias("end_seq"))


def second_chance_points(plays: DataFrame) -> DataFrame:
    """Points after a team's own offensive rebound, until the other team's next countable non-substitution play."""
    sheet = with_measures(plays).where(F.col("countable"))
    w = (Window.partitionBy("game_id", "period").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, -1))
    oreb = F.col("action") == V.OFF_REBOUND
    nonsub = F.col("sub").isNull()
    sheet = sheet.withColumns({
        "_oreb_home": F.max(F.when(oreb & (F.col("side") == "home"), F.col("seq"))).over(w),
        "_oreb_away": F.max(F.when(oreb & (F.col("side") == "away"), F.col("seq"))).over(w),
        "_act_home": F.max(F.when(nonsub & (F.col("side") == "home"), F.col("seq"))).over(w),
        "_act_away": F.max(F.when(nonsub & (F.col("side") == "away"), F.col("seq"))).over(w),
    })
    own_oreb = F.when(F.col("side") == "home", F.col("_oreb_home")).otherwise(F.col("_oreb_away"))
    other_act = F.when(F.col("side") == "home", F.col("_act_away")).otherwise(F.col("_act_home"))
    open_chance = own_oreb.isNotNull() & (other_act.isNull() | (own_oreb > other_act))
    sheet = sheet.withColumn("_sc", F.when(open_chance, F.col("points")).otherwise(0))
    agg = sheet.groupBy("game_id", "period", "team_id").agg(
        F.sum(oreb.cast("long")).alias("chances"),
        F.sum("_sc").cast("long").alias("second_chance_points"))
    return agg.where(F.col("chances") > 0)


def scoring_by_minute(plays: DataFrame) -> DataFrame:
    """Points per team in each minute of game time; a play at 0:00 counts in the minute before."""
    sheet = with_measures(plays).where(F.col("countable") & (F.col("points") > 0) & F.col("clock_s").isNotNull())
    elapsed = elapsed_seconds(F.col("period_no"), F.col("clock_s"))
    minute = F.floor(elapsed / 60) - F.when(F.col("clock_s") == 0, 1).otherwise(0)
    agg = (sheet.withColumn("minute", minute.cast("int")).where(F.col("minute").isNotNull())
                .groupBy("game_id", "team_id", "minute").agg(F.sum("points").cast("long").alias("points")))
    return agg.where(F.col("points") > 0)
