"""Team and player box scores by period and for the whole game, playing time,
plus-minus, clock-range totals and season totals.

Period and whole-game rows come from one aggregate over plays exploded into
their period scope and the ``TOTAL`` scope. The player report computes box
sums, playing time and plus-minus in the same aggregate, so it needs no join.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, Window, functions as F

from courtbook import vocabulary as V
from courtbook.functions.clock import clock_text_seconds, time_label
from courtbook.operators.oncourt import explode_scopes, scope_order, with_margin_contribution
from courtbook.operators.stats import BOX_COLUMNS, box_sum_exprs, finish_box, relabel_box, with_measures

PLAYER_REPORT_COLUMNS = (["game_id", "period", "team_id", "player", "seconds", "time"] + BOX_COLUMNS
                         + ["plus_minus"])


def countable_plays(plays: DataFrame) -> DataFrame:
    """Plays with measures that may enter box scores."""
    return with_measures(plays).where(F.col("countable"))


def with_one_date(rows: DataFrame) -> DataFrame:
    """Give all rows of a game its latest date; pages of one game may differ in it or lack it."""
    return rows.withColumn("game_date", F.max("game_date").over(Window.partitionBy("game_id")))


def team_report(plays: DataFrame, ordered: bool = True, keep_date: bool = False) -> DataFrame:
    """Team box score per (game_id, period, team_id) plus a TOTAL row per (game_id, team_id)."""
    scoped = explode_scopes(countable_plays(plays))
    keys = ["game_id", F.col("scope").alias("period"), "team_id"]
    agg = scoped.groupBy(*keys).agg(*box_sum_exprs(), *([F.max("game_date").alias("game_date")] if keep_date else []))
    if keep_date:
        agg = with_one_date(agg)
    cols = ["game_id", "period", "team_id"] + BOX_COLUMNS + (["game_date"] if keep_date else [])
    out = finish_box(agg).select(*cols)
    if ordered:
        out = out.orderBy("game_id", scope_order("period"), "team_id")
    return out


def player_scope_rows(plays: DataFrame, keep_date: bool = False) -> DataFrame:
    """One row per (game_id, scope, team_id, player) with a countable play in the scope:
    box sums, playing time and plus-minus.

    Playing time is the sum of IN clocks minus the sum of OUT clocks (null
    without an IN or an OUT); stints are deliberately not paired.
    """
    scoped = explode_scopes(countable_plays(plays))
    scoped = with_margin_contribution(scoped)
    in_clock = F.sum(F.when(F.col("sub") == "IN", F.col("clock_s")))
    out_clock = F.sum(F.when(F.col("sub") == "OUT", F.col("clock_s")))
    keys = ["game_id", F.col("scope").alias("period"), "team_id", "player"]
    agg = scoped.groupBy(*keys).agg(
        *box_sum_exprs(),
        (in_clock - out_clock).cast("long").alias("seconds"),
        F.sum("pm_part").cast("long").alias("plus_minus"),
        *([F.max("game_date").alias("game_date")] if keep_date else []),
    )
    if keep_date:
        agg = with_one_date(agg)
    return finish_box(agg).withColumn("time", time_label(F.col("seconds")))


def player_report(plays: DataFrame, ordered: bool = True, keep_date: bool = False) -> DataFrame:
    """Player box score by period and in total with playing time and plus-minus."""
    cols = PLAYER_REPORT_COLUMNS + (["game_date"] if keep_date else [])
    out = player_scope_rows(plays, keep_date=keep_date).select(*cols)
    if ordered:
        out = out.orderBy("game_id", scope_order("period"), "team_id", F.desc("points"),
                          F.desc("plus_minus"), "player")
    return out


def playing_time(plays: DataFrame) -> DataFrame:
    """Seconds and ``M:S`` label per (game_id, scope, team_id, player)."""
    scoped = explode_scopes(countable_plays(plays))
    in_clock = F.sum(F.when(F.col("sub") == "IN", F.col("clock_s")))
    out_clock = F.sum(F.when(F.col("sub") == "OUT", F.col("clock_s")))
    agg = scoped.groupBy("game_id", F.col("scope").alias("period"), "team_id", "player").agg(
        (in_clock - out_clock).cast("long").alias("seconds"))
    return agg.withColumn("time", time_label(F.col("seconds")))


def plus_minus(plays: DataFrame) -> DataFrame:
    """Score margin of each player while on court, per period and for the game (state carried), in that order."""
    scoped = explode_scopes(countable_plays(plays))
    scoped = with_margin_contribution(scoped)
    return (scoped.groupBy("game_id", F.col("scope").alias("period"), "team_id", "player")
                  .agg(F.sum("pm_part").cast("long").alias("plus_minus"))
                  .orderBy("game_id", scope_order("period"), "team_id", "player"))


def clean_name(name: str) -> str:
    """The play log's cleaning applied to a name given as a parameter."""
    return " ".join(unicodedata.normalize("NFC", name).split())


def range_filter(start_q: str = "1Q", start_t: str = "10:00", end_q: str = "4Q", end_t: str = "00:00"):
    """Predicate selecting plays inside a game-clock range (times are remaining clock, inclusive)."""
    order = {p: i for i, p in enumerate(V.PERIODS, start=1)}
    if start_q not in order or end_q not in order:
        raise ValueError(f"unknown period in range {start_q}..{end_q}")
    sq, eq = order[start_q], order[end_q]
    if sq > eq:
        raise ValueError(f"range starts at {start_q}, after its end {end_q}")
    st, et = clock_text_seconds(F.lit(start_t)), clock_text_seconds(F.lit(end_t))
    p, c = F.col("period_no"), F.col("clock_s")
    if sq == eq:
        return (p == sq) & (c >= et) & (c <= st)
    return (((p == sq) & (c <= st)) | ((p > sq) & (p < eq)) | ((p == eq) & (c >= et)))


def player_range_totals(plays: DataFrame, player: str, start_q: str = "1Q", start_t: str = "10:00",
                        end_q: str = "4Q", end_t: str = "00:00") -> DataFrame:
    """One player's totals over a clock range in every game; the default range excludes overtime."""
    cond = range_filter(start_q, start_t, end_q, end_t)
    rows = countable_plays(plays).where((F.col("player") == clean_name(player)) & cond)
    agg = rows.groupBy("game_id", "team_id", "player").agg(*box_sum_exprs())
    return finish_box(agg).select("game_id", "team_id", "player", *BOX_COLUMNS)


def clutch_player_totals(plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Season totals in the closing minutes: 4Q with at most 5:00 left, and all overtime."""
    in_range = ((F.col("period") == "4Q") & (F.col("clock_s") <= 300)) | (F.col("period") == "OT")
    rows = countable_plays(plays).where(in_range)
    per_game = rows.groupBy("game_id", "team_id", "player").agg(*box_sum_exprs())
    per_game = per_game.join(schedule.select("game_id", "season_key"), "game_id", "left")
    sums = [F.sum(c).cast("long").alias(c) for c in per_game.columns
            if c not in ("game_id", "team_id", "player", "season_key")]
    season = per_game.groupBy("season_key", "team_id", "player").agg(
        F.count(F.lit(1)).alias("games"), *sums)
    return finish_box(season).select("season_key", "team_id", "player", "games", *BOX_COLUMNS)


def season_player_totals(report_total: DataFrame, schedule: DataFrame) -> DataFrame:
    """Season totals per (season_key, team_id, player) from player-report TOTAL rows."""
    rows = report_total.join(schedule.select("game_id", "season_key"), "game_id")
    made_att = [f"{k}_{p}" for k in ("fg2", "fg3", "fg", "ft") for p in ("made", "att")]
    sums = [F.sum(c).cast("long").alias(c) for c in ["points"] + made_att + list(
        ["assists", "rebounds", "dunks", "steals", "blocks", "fouls", "good_defense", "turnovers"])]
    agg = rows.groupBy("season_key", "team_id", "player").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("seconds").cast("long").alias("seconds"),
        *sums,
        F.sum("plus_minus").cast("long").alias("plus_minus"),
    )
    return relabel_box(agg).select("season_key", "team_id", "player", "games", "seconds", *BOX_COLUMNS,
                                   "plus_minus")


def top_scorers(season_totals: DataFrame, top: int = 10) -> DataFrame:
    """Leading scorers of each season; rank = 1 + rows with more points, ties at the cut kept."""
    w = Window.partitionBy("season_key").orderBy(F.desc("points"))
    ranked = season_totals.withColumn("rank", F.rank().over(w))
    return (ranked.where(F.col("rank") <= top)
                  .select("season_key", "team_id", "player", F.col("rank").cast("int"), "points", "games",
                          (F.col("points") / F.col("games")).alias("points_per_game")))


def player_game_log(report_total: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each player's games in season order with running season averages up to and including the game."""
    rows = report_total.join(schedule.select("game_id", "season_key", "scheduled_at", "game_date"), "game_id")
    key = ["season_key", "team_id", "player"]
    order = Window.partitionBy(*key).orderBy("scheduled_at", "game_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        *key, "game_id", "game_date", F.row_number().over(order).cast("int").alias("game_number"),
        "seconds", "points", "rebounds", "assists", "plus_minus",
        F.round(F.avg("points").over(upto), 3).alias("avg_points"),
        F.round(F.avg("rebounds").over(upto), 3).alias("avg_rebounds"),
        F.round(F.avg("assists").over(upto), 3).alias("avg_assists"),
        F.sum("points").over(upto).cast("long").alias("season_points"))
