"""On-court state replayed from substitutions, without a row loop.

Within a ``(game_id, scope)`` in ``seq`` order, let ``net(team, r)`` be the
team's points minus the opponents' points over rows up to ``r``. A player is on
court between an IN and their next substitution, so their plus-minus is the sum,
over their IN rows, of ``net`` at the next substitution (or at the end of the
scope) minus ``net`` at the IN. Repeated INs telescope and stray OUTs add
nothing, which is exactly the replay semantics. All windows share ``game_id`` in
their partition keys, so one hash partitioning by ``game_id`` serves them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtbook.vocabulary import PERIODS, TOTAL


def explode_scopes(df: DataFrame) -> DataFrame:
    """Each play once in its period scope and once in the whole-game ``TOTAL`` scope."""
    return df.withColumn("scope", F.explode(F.array(F.col("period"), F.lit(TOTAL))))


def scope_order(col: str = "period"):
    """Sort key putting 1Q..4Q, OT, then TOTAL."""
    expr = F.when(F.col(col) == TOTAL, F.lit(len(PERIODS) + 1))
    for number, name in enumerate(PERIODS, start=1):
        expr = expr.when(F.col(col) == name, F.lit(number))
    return expr.otherwise(F.lit(99))


def with_margin_contribution(scoped: DataFrame) -> DataFrame:
    """Add ``pm_part``: each IN row's share of its player's plus-minus; 0 on other rows.

    Input: countable plays with ``game_id, scope, seq, team_id, player, sub, points``.
    """
    pts = F.when(F.col("sub").isNull(), F.col("points")).otherwise(F.lit(0)).cast("long")
    df = scoped.withColumn("_pts", pts)
    scope_w = Window.partitionBy("game_id", "scope")
    team_w = Window.partitionBy("game_id", "scope", "team_id")
    running = Window.unboundedPreceding, Window.currentRow
    df = df.withColumns({
        "_cum_all": F.sum("_pts").over(scope_w.orderBy("seq").rowsBetween(*running)),
        "_cum_team": F.sum("_pts").over(team_w.orderBy("seq").rowsBetween(*running)),
        "_tot_all": F.sum("_pts").over(scope_w),
        "_tot_team": F.sum("_pts").over(team_w),
    })
    df = df.withColumns({
        "_net": 2 * F.col("_cum_team") - F.col("_cum_all"),
        "_final": 2 * F.col("_tot_team") - F.col("_tot_all"),
        "_is_sub": F.col("sub").isNotNull(),
    })
    sub_w = Window.partitionBy("game_id", "scope", "team_id", "player", "_is_sub").orderBy("seq")
    df = df.withColumn("_next_net", F.lead("_net").over(sub_w))
    part = F.when(F.col("sub") == "IN", F.coalesce(F.col("_next_net"), F.col("_final")) - F.col("_net"))
    return (df.withColumn("pm_part", F.coalesce(part, F.lit(0)).cast("long"))
              .drop("_pts", "_cum_all", "_cum_team", "_tot_all", "_tot_team", "_net", "_final",
                    "_is_sub", "_next_net"))
