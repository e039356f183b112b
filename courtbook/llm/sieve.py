"""A sieve of fixed size that keeps rows which a join would drop out of the join's shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

SIEVE_BITS = 1 << 24


def may_be_among(value: Column, wanted: DataFrame) -> Column:
    """True for every value in the only column of ``wanted``, and for few others while it is small.

    The sieve has ``SIEVE_BITS`` bits whatever the size of ``wanted``. A null counts as a value.
    """
    place = lambda x: F.pmod(F.xxhash64(x), F.lit(SIEVE_BITS)) + 1
    parts = (wanted.select(place(F.col(wanted.columns[0])).alias("place"))
             .groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bits = np.zeros((SIEVE_BITS // 32768 + 2, 4096), np.uint8)
    for row in parts.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    sieve = wanted.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def passes(places: pd.Series) -> pd.Series:
        at = places.to_numpy() - 1 + 32768  # parts are numbered from 1
        return pd.Series((sieve.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return passes(place(value))
