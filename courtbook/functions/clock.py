"""Game clock expressions. The clock counts down and restarts each period."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from courtbook.vocabulary import PERIODS


def clock_seconds(clock: Column) -> Column:
    """Seconds remaining from an ``MM:SS`` clock; null unless it is exactly two digits, ':', two digits."""
    ok = clock.rlike(r"^[0-9]{2}:[0-9]{2}\z")
    value = F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")
    return F.when(ok, value)


def clock_text_seconds(text: Column) -> Column:
    """Seconds from an ``MM:SS`` text given as a parameter (lenient about the minute width)."""
    parts = F.split(text, ":")
    return F.element_at(parts, 1).cast("int") * 60 + F.element_at(parts, 2).cast("int")


def period_number(period: Column) -> Column:
    """1..5 for 1Q..4Q and OT, null otherwise."""
    expr = None
    for number, name in enumerate(PERIODS, start=1):
        expr = (F.when(period == name, F.lit(number)) if expr is None
                else expr.when(period == name, F.lit(number)))
    return expr


def time_label(seconds: Column) -> Column:
    """``M:S`` with floor division and a non-negative remainder, no padding: 305 -> 5:5, -5 -> -1:55."""
    return F.when(seconds.isNotNull(),
                  F.concat(F.floor(seconds / 60).cast("long").cast("string"), F.lit(":"),
                           F.pmod(seconds, F.lit(60)).cast("string")))


def elapsed_seconds(period_no: Column, clock_s: Column) -> Column:
    """Seconds of game time elapsed at a play: regular periods are 600 s, overtime 300 s."""
    return (F.when(period_no <= 4, (period_no - 1) * 600 + 600 - clock_s)
            .when(period_no == 5, 2400 + 300 - clock_s))
