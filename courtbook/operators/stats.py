"""Per-play numeric measures (the stat sheet) and the box-score sums built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtbook import vocabulary as V
from courtbook.functions.labels import shooting_label

MEASURE_COLUMNS = ["points", "fg2_missed", "fg2_made", "fg3_missed", "fg3_made", "fg_missed", "fg_made",
                   "ft_missed", "ft_made", "assists", "rebounds", "dunks", "steals", "blocks", "fouls",
                   "good_defense", "turnovers", "other_fouls"]

# Report statistics in published order, after the made/att pairs.
COUNT_STATS = ["assists", "rebounds", "dunks", "steals", "blocks", "fouls", "good_defense", "turnovers"]
SHOT_KINDS = ["fg2", "fg3", "fg", "ft"]
BOX_COLUMNS = (["points"] + [f"{k}_{p}" for k in SHOT_KINDS for p in ("made", "att")]
               + [f"{k}_label" for k in SHOT_KINDS] + COUNT_STATS)


def _is(action: Column, *words: str) -> Column:
    return F.when(action.isin(*words), F.lit(1)).otherwise(F.lit(0))


def with_measures(plays: DataFrame, dunk_is_field_goal: bool = True) -> DataFrame:
    """Add the numeric measures and ``countable`` to every play.

    A dunk is a made two (set ``dunk_is_field_goal=False`` for feeds that log
    the basket as a separate play); ``시도`` actions are misses. Only countable
    plays (a player, no parse error, not an other-foul) enter box scores.
    """
    a = F.col("action")
    two_made = (V.FG2_MADE, V.DUNK_MADE) if dunk_is_field_goal else (V.FG2_MADE,)
    df = plays.withColumns({
        "fg2_made": _is(a, *two_made),
        "fg2_missed": _is(a, V.FG2_MISSED),
        "fg3_made": _is(a, V.FG3_MADE),
        "fg3_missed": _is(a, V.FG3_MISSED),
        "ft_made": _is(a, V.FT_MADE),
        "ft_missed": _is(a, V.FT_MISSED),
        "rebounds": _is(a, V.OFF_REBOUND, V.DEF_REBOUND),
        "assists": _is(a, V.ASSIST),
        "dunks": _is(a, V.DUNK_MADE),
        "steals": _is(a, V.STEAL),
        "blocks": _is(a, V.BLOCK),
        "fouls": _is(a, V.FOUL),
        "good_defense": _is(a, V.GOOD_DEFENSE),
        "turnovers": _is(a, V.TURNOVER),
        "other_fouls": _is(a, V.OTHER_FOUL),
    })
    df = df.withColumns({
        "fg_made": F.col("fg2_made") + F.col("fg3_made"),
        "fg_missed": F.col("fg2_missed") + F.col("fg3_missed"),
        "points": 2 * F.col("fg2_made") + 3 * F.col("fg3_made") + F.col("ft_made"),
        "countable": (F.col("player").isNotNull() & F.col("parse_error").isNull()
                      & (F.coalesce(F.col("action"), F.lit("")) != V.OTHER_FOUL)),
    })
    return df


def stat_sheet(plays: DataFrame) -> DataFrame:
    """One row of measures per play, keyed by ``(game_id, seq)``."""
    cols = ["game_id", "seq", "points", "fg2_missed", "fg2_made", "fg3_missed", "fg3_made", "fg_missed",
            "fg_made", "ft_missed", "ft_made", "assists", "rebounds", "dunks", "steals", "blocks", "fouls",
            "good_defense", "turnovers", "other_fouls", "countable"]
    return with_measures(plays).select(*cols)


def box_sum_exprs() -> list[Column]:
    """Aggregate expressions producing the summed made/missed counts and statistics."""
    names = ["points", "fg2_made", "fg2_missed", "fg3_made", "fg3_missed", "fg_made", "fg_missed",
             "ft_made", "ft_missed"] + COUNT_STATS
    return [F.sum(n).cast("long").alias(n) for n in names]


def finish_box(df: DataFrame) -> DataFrame:
    """Turn summed made/missed into made/att pairs and labels; returns key columns + BOX_COLUMNS."""
    df = df.withColumns({f"{k}_att": F.col(f"{k}_made") + F.col(f"{k}_missed") for k in SHOT_KINDS})
    df = df.withColumns({f"{k}_label": shooting_label(F.col(f"{k}_made"), F.col(f"{k}_att"))
                         for k in SHOT_KINDS})
    return df.drop(*[f"{k}_missed" for k in SHOT_KINDS])


def relabel_box(df: DataFrame) -> DataFrame:
    """Recompute the four labels from summed made/att columns (for totals over reports)."""
    return df.withColumns({f"{k}_label": shooting_label(F.col(f"{k}_made"), F.col(f"{k}_att"))
                           for k in SHOT_KINDS})
