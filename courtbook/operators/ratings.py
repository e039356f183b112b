"""Team ratings from game results: Elo, Massey least squares and a random-walk rank.

Spark aggregates the results into small per-league or per-season inputs (one
row per game or per team pair); only those go to the per-group solver, whose
size is bounded by the number of teams (Massey, rank) or the number of games
(Elo, which is sequential by definition).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from courtbook.operators.results import final_results, team_games
from courtbook.shipping import ship_by_value

ELO_START = 1500.0
ELO_K = 20.0
DAMPING = 0.85


def _elo_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["scheduled_at", "game_id"], kind="mergesort")
    rating: dict[int, float] = {}
    games: dict[int, int] = {}
    last: dict[int, str] = {}
    for h, a, margin, gid in zip(pdf["home_team_id"], pdf["away_team_id"], pdf["margin"], pdf["game_id"]):
        rh, ra = rating.get(h, ELO_START), rating.get(a, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
        score = 1.0 if margin > 0 else (0.5 if margin == 0 else 0.0)
        delta = ELO_K * (score - expected)
        rating[h], rating[a] = rh + delta, ra - delta
        for t in (h, a):
            games[t] = games.get(t, 0) + 1
            last[t] = gid
    league = pdf["league"].iloc[0]
    return pd.DataFrame({"league": league, "team_id": list(rating),
                         "rating": [rating[t] for t in rating], "games": [games[t] for t in rating],
                         "last_game_id": [last[t] for t in rating]})


def elo_ratings(results: DataFrame, schedule: DataFrame, teams: DataFrame) -> DataFrame:
    """Elo ratings per league, games processed by tip-off time then game id; no reset between seasons."""
    r = final_results(results, schedule).where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    r = r.join(schedule.select("game_id", "scheduled_at"), "game_id")
    leagues = F.broadcast(teams.select(F.col("team_id").alias("home_team_id"), "league"))  # fixed-size dimension
    r = r.join(leagues, "home_team_id").select("league", "game_id", "scheduled_at", "home_team_id",
                                                "away_team_id", "margin")
    schema = "league string, team_id long, rating double, games long, last_game_id string"
    return r.groupBy("league").applyInPandas(_elo_group, schema)


def _massey_group(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["home_team_id"]) | set(pdf["away_team_id"]))
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    lap = np.zeros((n, n))
    rhs = np.zeros(n)
    played = np.zeros(n, dtype=np.int64)
    for h, a, cnt, margin in zip(pdf["home_team_id"], pdf["away_team_id"], pdf["n"], pdf["margin_sum"]):
        i, j = index[h], index[a]
        lap[i, i] += cnt
        lap[j, j] += cnt
        lap[i, j] -= cnt
        lap[j, i] -= cnt
        rhs[i] += margin
        rhs[j] -= margin
        played[i] += cnt
        played[j] += cnt
    # The minimum-norm least-squares solution sums to zero on every connected group of teams.
    ratings = np.linalg.pinv(lap) @ rhs
    return pd.DataFrame({"season_key": pdf["season_key"].iloc[0], "team_id": teams,
                         "rating": ratings, "games": played})


def massey_ratings(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Least-squares point-margin ratings per season, each connected group summing to zero."""
    r = final_results(results, schedule).where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    pairs = r.groupBy("season_key", "home_team_id", "away_team_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("margin").cast("double").alias("margin_sum"))
    schema = "season_key string, team_id long, rating double, games long"
    return pairs.groupBy("season_key").applyInPandas(_massey_group, schema)


def _walk_group(pdf: pd.DataFrame) -> pd.DataFrame:
    nodes = sorted(set(pdf["src"]) | set(pdf["dst"].dropna().astype("int64")))
    index = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for s, d, w in zip(pdf["src"], pdf["dst"], pdf["w"]):
        if pd.notna(d) and w > 0:
            weights[index[s], index[int(d)]] += w
    out_sum = weights.sum(axis=1)
    trans = np.where(out_sum[:, None] > 0, weights / np.where(out_sum[:, None] > 0, out_sum[:, None], 1), 1.0 / n)
    # Stationary vector of s = d * trans^T s + (1 - d)/n, solved exactly.
    system = np.eye(n) - DAMPING * trans.T
    score = np.linalg.solve(system, np.full(n, (1.0 - DAMPING) / n))
    score = score / score.sum()
    key = np.round(score, 12)
    rank = [1 + int((key > k).sum()) for k in key]
    return pd.DataFrame({"season_key": pdf["season_key"].iloc[0], "team_id": nodes, "score": score, "rank": rank})


def win_graph_rank(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Random-walk (PageRank, damping 0.85) score on the season's loser -> winner graph."""
    games = team_games(final_results(results, schedule)).where(F.col("team_id").isNotNull())
    # Every team-game gives a node row; a loss also gives an edge to the winner (one pass).
    rows = F.array(F.struct(F.lit(None).cast("long").alias("dst"), F.lit(0).cast("long").alias("w")),
                   F.when(F.col("outcome") == "L", F.struct(F.col("opponent_id").alias("dst"),
                                                            F.lit(1).cast("long").alias("w"))))
    graph = (games.select("season_key", F.col("team_id").alias("src"), F.explode(rows).alias("x"))
                  .where(F.col("x").isNotNull())
                  .groupBy("season_key", "src", F.col("x.dst").alias("dst")).agg(F.sum("x.w").alias("w")))
    schema = "season_key string, team_id long, score double, rank int"
    return graph.groupBy("season_key").applyInPandas(_walk_group, schema)


PENALTY = 1000.0


def _ridge_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve one season's normal equations; rows without a second player hold the right-hand side."""
    players = pdf[pdf["other_player"].isna()].sort_values(["team_id", "player"])
    index = {key: i for i, key in enumerate(zip(players["team_id"], players["player"]))}
    pairs = pdf[pdf["other_player"].notna()]
    at = [index[key] for key in zip(pairs["team_id"], pairs["player"])]
    other = [index[key] for key in zip(pairs["other_team_id"].astype("int64"), pairs["other_player"])]
    matrix = np.eye(len(players)) * PENALTY
    matrix[at, other] += pairs["weight"].to_numpy()
    effect = np.linalg.solve(matrix, players["weight"].to_numpy())
    return pd.DataFrame({"season_key": players["season_key"], "team_id": players["team_id"], "player": players["player"],
                         "rating": 100 * effect, "plays": players["plays"]})


def adjusted_plus_minus(stretches: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each player's effect on the margin per 100 plays, given the others on court, per season.

    Ridge regression of the margin on who is on court for both sides. Stretches with the same players
    are added up first, then their pairs of players; a season's equations have one row per player.
    """
    keys = ["season_key", "home_team_id", "away_team_id", "home", "away"]
    games = schedule.select("game_id", "season_key", "home_team_id", "away_team_id")
    rows = stretches.drop("home_team_id", "away_team_id").join(games, "game_id")
    groups = rows.groupBy(*keys).agg(F.sum("plays").alias("n"), F.sum(F.col("home_points") - F.col("away_points")).alias("margin"))
    signed = lambda side, sign: F.transform(side, lambda player: F.struct(
        F.col(f"{side}_team_id").alias("team_id"), player.alias("player"), F.lit(sign).alias("sign")))
    groups = groups.select("season_key", "n", "margin", F.concat(signed("home", 1), signed("away", -1)).alias("on_court"))
    rows = groups.select("season_key", "n", "margin", "on_court", F.explode("on_court").alias("a"))
    right = F.struct(F.lit(None).cast("long").alias("team_id"), F.lit(None).cast("string").alias("player"), F.lit(0).alias("sign"))
    rows = rows.select("season_key", "n", "margin", "a", F.explode(F.concat(F.array(right), F.col("on_court"))).alias("b"))
    value = F.when(F.col("b.sign") == 0, F.col("a.sign") * F.col("margin")).otherwise(F.col("a.sign") * F.col("b.sign") * F.col("n"))
    sums = rows.groupBy("season_key", "a.team_id", "a.player", F.col("b.team_id").alias("other_team_id"), F.col("b.player").alias("other_player"))
    equations = sums.agg(F.sum(value).cast("double").alias("weight"), F.sum("n").alias("plays"))
    return equations.groupBy("season_key").applyInPandas(_ridge_group, "season_key string, team_id long, player string, rating double, plays long")


ship_by_value(__name__)
