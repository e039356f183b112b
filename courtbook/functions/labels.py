"""Shooting percentages and their printed labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def shooting_rate(made: Column, att: Column) -> Column:
    """made*100/att rounded half to even to one decimal; 0.0 when there is no attempt.

    ``made*1000/att`` is an exact integer ratio, so a correctly rounded double
    division lands exactly on every half-way case and ``rint`` rounds it to even.
    """
    return F.when(att > 0, F.rint(made.cast("double") * 1000.0 / att) / 10.0).otherwise(F.lit(0.0))


def shooting_label(made: Column, att: Column) -> Column:
    """``66.7% (2/3)``; 0/0 gives ``0.0% (0/0)``."""
    return F.concat(shooting_rate(made, att).cast("string"), F.lit("% ("),
                    made.cast("long").cast("string"), F.lit("/"), att.cast("long").cast("string"),
                    F.lit(")"))
