"""Most similar player-seasons by statistical profile.

Profiles are built with Spark aggregates; the exact top five per row are found
per season with one matrix product (players of a season number in the
hundreds), and only those five rows per player leave the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from courtbook.shipping import ship_by_value

PROFILE_STATS = ["points", "rebounds", "assists", "steals", "blocks", "turnovers", "fg3_att", "ft_att"]
TOP = 5


def _top_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["team_id", "player"], kind="mergesort").reset_index(drop=True)
    x = pdf[PROFILE_STATS].to_numpy(dtype=float)
    norms = np.linalg.norm(x, axis=1)
    safe = np.where(norms > 0, norms, 1.0)
    unit = x / safe[:, None]
    sim = unit @ unit.T
    sim[norms == 0, :] = 0.0
    sim[:, norms == 0] = 0.0
    rows = []
    n = len(pdf)
    order_key = np.arange(n)  # rows are sorted by (team_id, player), so the index breaks ties
    for i in range(n):
        s = np.round(sim[i], 12)
        s[i] = -np.inf
        cand = np.lexsort((order_key, -s))
        cand = [j for j in cand if j != i][:TOP]
        for rank, j in enumerate(cand, start=1):
            rows.append((pdf.at[i, "season_key"], int(pdf.at[i, "team_id"]), pdf.at[i, "player"], rank,
                         int(pdf.at[j, "team_id"]), pdf.at[j, "player"], float(sim[i, j])))
    return pd.DataFrame(rows, columns=["season_key", "team_id", "player", "rank", "other_team_id",
                                       "other_player", "similarity"])


def player_similarity(season_totals: DataFrame, min_games: int = 5) -> DataFrame:
    """For each player-season with at least ``min_games`` games, the five most similar in the same season."""
    rows = season_totals.where((F.col("games") >= min_games) & F.col("team_id").isNotNull())
    profile = rows.select("season_key", "team_id", "player",
                          *[(F.col(c) / F.col("games")).alias(c) for c in PROFILE_STATS])
    schema = ("season_key string, team_id long, player string, rank int, other_team_id long, "
              "other_player string, similarity double")
    return profile.groupBy("season_key").applyInPandas(_top_group, schema)


ship_by_value(__name__)
