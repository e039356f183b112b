"""Player figures that late or corrected messages changed after game night."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtbook.operators import plays as P
from courtbook.operators.reports import player_report
from courtbook.operators.stats import COUNT_STATS

STATS = ["points", "fg2_made", "fg2_att", "fg3_made", "fg3_att", "ft_made", "ft_att", *COUNT_STATS, "seconds", "plus_minus"]


def postgame_corrections(play_feed: DataFrame, schedule: DataFrame, hours: int = 4) -> DataFrame:
    """Every figure of a player's game that differs between ``hours`` after tip-off and now.

    One aggregate over the feed finds the newest delivery of each event at both times. Only games in
    which some event differs are reported on, with both states side by side as games of their own.
    """
    feed = play_feed.where(F.col("period").isNotNull()).join(schedule.select("game_id", "scheduled_at"), "game_id")
    in_time = F.col("received_at") <= F.col("scheduled_at") + F.make_dt_interval(hours=F.lit(hours))
    delivery = F.struct(*P.RAW_PAYLOAD)
    tasks = P.play_tasks(play_feed)
    events = feed.repartition(tasks, *P.EVENT_KEY).groupBy(*P.EVENT_KEY).agg(
        F.max(F.when(in_time, delivery)).alias("at_close"), F.max(delivery).alias("final"))
    content = lambda state: F.struct(*[F.col(f"{state}.{c}") for c in ("home_text", "clock", "away_text")])
    differs = F.col("at_close").isNull() | ~content("at_close").eqNullSafe(content("final"))
    events = events.repartition(tasks, "game_id").withColumn("differs", F.max(differs).over(Window.partitionBy("game_id"))).where("differs")
    states = F.array(*[F.struct(F.lit(s).alias("state"), F.col(s).alias("w")) for s in ("at_close", "final")])
    raw = events.select("game_id", "period", "event_no", F.explode(states).alias("s")).where(F.col("s.w").isNotNull())
    raw = raw.select("game_id", "period", "event_no", "s.state", "s.w.*")
    plays = P.attach_teams(P.parse_raw_plays(raw).where(F.col("side").isNotNull()), schedule)
    plays = plays.withColumn("game_id", F.concat("state", F.lit(" "), "game_id"))
    plays = P.number_plays(plays.repartition(tasks, "game_id"))
    report = player_report(plays, ordered=False).where(F.col("period") == "TOTAL")
    state, game = F.split_part("game_id", F.lit(" "), F.lit(1)), F.expr("substring(game_id, instr(game_id, ' ') + 1)")
    figures = F.explode(F.array(*[F.struct(F.lit(c).alias("stat"), F.col(c).cast("long").alias("value")) for c in STATS]))
    rows = report.select(state.alias("state"), game.alias("game_id"), "team_id", "player", figures.alias("f"))
    both = rows.groupBy("game_id", "team_id", "player", "f.stat").agg(
        *[F.max(F.when(F.col("state") == s, F.col("f.value"))).alias(s) for s in ("at_close", "final")])
    return both.where(~F.col("at_close").eqNullSafe(F.col("final")))
