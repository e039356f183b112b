"""Ratings, similarity and models against independent computations and held-out quality."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtbook import vocabulary as V
from courtbook.operators import reports as R
from courtbook.operators import similarity as SM
from courtbook.plans.context import JobContext


@pytest.fixture(scope="module")
def ctx(spark, data_root):
    c = JobContext(spark, os.path.join(data_root, "sf0.1"), store_plays=True)
    return c


def test_similarity_brute_force(ctx):
    totals = R.season_player_totals(ctx.player_totals, ctx.schedule).cache()
    got = defaultdict(list)
    for r in SM.player_similarity(totals).collect():
        got[(r.season_key, r.team_id, r.player)].append((r.rank, r.other_team_id, r.other_player))
    rows = [r for r in totals.collect() if r.games >= 5 and r.team_id is not None]
    prof = {(r.season_key, r.team_id, r.player): [getattr(r, c) / r.games for c in SM.PROFILE_STATS] for r in rows}
    assert got, "sf0.1 has player-seasons with five or more games"
    for key, vec in prof.items():
        def cos(a, b):
            na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
            return 0.0 if na == 0 or nb == 0 else sum(x * y for x, y in zip(a, b)) / (na * nb)
        others = [(round(-cos(vec, v), 12), k[1], k[2]) for k, v in prof.items() if k[0] == key[0] and k != key]
        expected = [(i + 1, t, p) for i, (_, t, p) in enumerate(sorted(others)[:5])]
        assert sorted(got[key]) == expected


def counting_reads(rows, column):
    """The rows, and an accumulator that counts how often one is worked out."""
    reads = rows.sparkSession.sparkContext.accumulator(0)

    def count(value):
        reads.add(1)
        return value

    return rows.withColumn(column, F.udf(count, rows.schema[column].dataType).asNondeterministic()(column)), reads


def made_up_plays(spark, games=12):
    """Two-pointers, made up for the test: each side hits and misses, and the home side wins every other game."""
    rows = [(f"g{g}", seq, "1Q", 1, 600 - seq, side, 1 if side == "home" else 2, side, action, None, None)
            for g in range(games) for seq, (side, action) in enumerate(
                [("home", V.FG2_MADE), ("away", V.FG2_MADE), ("home", V.FG2_MISSED), ("away", V.FG2_MISSED),
                 ("home" if g % 2 else "away", V.FG2_MADE)], start=1)]
    return spark.createDataFrame(rows, "game_id string, seq long, period string, period_no int, clock_s int, side string, "
                                       "team_id long, player string, action string, sub string, parse_error string")
