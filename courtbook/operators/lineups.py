"""Five-player units, on/off margins, stints, assists and scoring streaks.

Lineups are tracked without pairing plays with players: the players on court only
change at substitutions, so a game is a short row of stretches between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtbook import vocabulary as V
from courtbook.functions.clock import elapsed_seconds, period_number
from courtbook.operators.stats import with_measures

def on_court_stints(plays: DataFrame) -> DataFrame:
    """Continuous on-court stretches per player and period, from an IN to the next OUT."""
    subs = plays.where(F.col("sub").isNotNull())
    w = Window.partitionBy("game_id", "team_id", "player", "period").orderBy("seq")
    subs = subs.withColumn("_prev", F.lag("sub").over(w))
    nxt = F.first(F.when(F.col("sub") == "OUT", F.struct("seq", "clock_s")), ignorenulls=True).over(
        w.rowsBetween(1, Window.unboundedFollowing))
    subs = subs.withColumn("_end", nxt)
    starts = subs.where((F.col("sub") == "IN") & ~F.col("_prev").eqNullSafe("IN"))
    return starts.select("game_id", "team_id", "player", "period", F.col("seq").alias("start_seq"),
                         F.col("_end.seq").alias("end_seq"), F.col("clock_s").alias("start_clock_s"),
                         F.col("_end.clock_s").alias("end_clock_s"))


def substitution_patterns(stints: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each player's usual game minutes of entering and leaving, per numbered stint of a period.

    Minutes are medians over the games with that stint; ``share`` is the part of the team's games
    (with any stint in that period) that have it.
    """
    order = Window.partitionBy("game_id", "team_id", "player", "period").orderBy("start_seq")
    number = period_number(F.col("period"))
    ends = F.when(F.col("end_seq").isNull(), 0).otherwise(F.col("end_clock_s"))
    minute = lambda clock_s: elapsed_seconds(number, clock_s) / 60
    rows = stints.join(schedule.select("game_id", "season_key"), "game_id").withColumns({
        "stint": F.row_number().over(order), "enters": minute(F.col("start_clock_s")), "leaves": minute(ends)})
    usual = rows.groupBy("season_key", "team_id", "player", "period", "stint").agg(
        F.count(F.lit(1)).alias("games"), F.median("enters").alias("enter_minute"), F.median("leaves").alias("leave_minute"))
    team_games = rows.groupBy("season_key", "team_id", "period").agg(F.count_distinct("game_id").alias("team_games"))
    return usual.join(team_games, ["season_key", "team_id", "period"]).select(
        "season_key", "team_id", "player", "period", "stint", "games", (F.col("games") / F.col("team_games")).alias("share"),
        "enter_minute", "leave_minute")


def on_court_stretches(plays: DataFrame) -> DataFrame:
    """The stretches of each game between substitutions in which something else happened.

    One row per stretch with the players ``home`` and ``away`` on court (whole-game state, sorted),
    both ``team_id``s, the number of countable ``plays`` and the points of both sides.
    A player is on court from an IN to their next substitution, so each IN covers a range of stretches.
    """
    sheet = with_measures(plays).where(F.col("countable"))
    game = Window.partitionBy("game_id")
    sheet = sheet.withColumn("is_sub", F.col("sub").isNotNull()).withColumns({
        "stretch": F.count_if("is_sub").over(game.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "subs": F.count_if("is_sub").over(game)})
    own = Window.partitionBy("game_id", "side", "player", "is_sub").orderBy("seq")
    until = F.coalesce(F.lead("stretch").over(own) - 1, F.col("subs"))
    covered = F.when(F.col("is_sub"), F.when(F.col("sub") == "IN", F.sequence("stretch", "until"))).otherwise(F.array("stretch"))
    rows = sheet.withColumn("until", until).select("game_id", "side", "team_id", "player", "is_sub", "points", F.explode(covered).alias("stretch"))
    per_side = lambda aggregate, value, name: [aggregate(F.when(F.col("side") == s, value)).alias(f"{s}{name}") for s in ("home", "away")]
    points = F.when(~F.col("is_sub"), F.col("points"))
    stretches = rows.groupBy("game_id", "stretch").agg(
        F.count_if(~F.col("is_sub")).alias("plays"), *per_side(F.sum, points, "_points"), *per_side(F.max, F.col("team_id"), "_team_id"),
        *per_side(lambda players: F.array_sort(F.collect_set(players)), F.when(F.col("is_sub"), F.col("player")), ""))
    return stretches.where("plays > 0").fillna(0, ["home_points", "away_points"])


def lineup_plus_minus(plays: DataFrame) -> DataFrame:
    """Points for and against each five-player unit, over countable non-substitution plays."""
    sides = [F.struct(F.col(f"{s}_team_id").alias("team_id"), F.col(s).alias("lineup"), F.col(f"{s}_points").alias("pf"),
                      F.col(f"{other}_points").alias("pa")) for s, other in (("home", "away"), ("away", "home"))]
    rows = on_court_stretches(plays).select("game_id", "plays", F.explode(F.array(*sides)).alias("x")).select("game_id", "plays", "x.*")
    units = rows.where(F.size("lineup") == 5).groupBy("game_id", "team_id", "lineup").agg(
        F.sum("plays").alias("plays"), F.sum("pf").alias("points_for"), F.sum("pa").alias("points_against"))
    return units.withColumn("net", F.col("points_for") - F.col("points_against"))


def player_on_off(report_total: DataFrame) -> DataFrame:
    """Team margin with each player on court (= TOTAL plus-minus) and off court.

    A team's final margin is its players' points minus the other team's,
    taken from the same TOTAL rows (substitutions score nothing).
    """
    w = Window.partitionBy("game_id")
    team_points = F.sum("points").over(Window.partitionBy("game_id", "team_id"))
    margin = 2 * team_points - F.sum("points").over(w)
    return report_total.select("game_id", "team_id", "player", F.col("plus_minus").alias("on_margin"),
                               (margin - F.col("plus_minus")).alias("off_margin"))


def assist_pairs(plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Passer and scorer pairs: an assist goes to the last earlier non-assist play if it is the team's made shot."""
    sheet = with_measures(plays).where(F.col("countable") & F.col("sub").isNull())
    is_assist = F.col("action") == V.ASSIST
    w = (Window.partitionBy("game_id", "period").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.last(F.when(~is_assist, F.struct("fg_made", "team_id", "player", "points")), ignorenulls=True)
    sheet = sheet.withColumn("_prior", prior.over(w))
    assists = sheet.where(is_assist)
    matched = (F.col("_prior.fg_made") == 1) & F.col("_prior.team_id").eqNullSafe(F.col("team_id"))
    assists = assists.select("game_id", "team_id", F.col("player").alias("passer"),
                             F.when(matched, F.col("_prior.player")).alias("scorer"),
                             F.when(matched, F.col("_prior.points")).otherwise(0).alias("pts"))
    assists = assists.join(schedule.select("game_id", "season_key"), "game_id", "left")
    return assists.groupBy("season_key", "team_id", "passer", "scorer").agg(
        F.count(F.lit(1)).alias("assists"), F.sum("pts").cast("long").alias("points"))


def player_streaks(report_total: DataFrame, schedule: DataFrame, threshold: int = 10) -> DataFrame:
    """Longest run of consecutive games with at least ``threshold`` points, per player and season."""
    rows = report_total.join(schedule.select("game_id", "season_key", "scheduled_at"), "game_id")
    key = ["season_key", "team_id", "player"]
    w = Window.partitionBy(*key).orderBy("scheduled_at", "game_id")
    rows = rows.withColumn("_hot", (F.col("points") >= threshold).cast("int"))
    rows = rows.withColumn("_rn", F.row_number().over(w))
    rows = rows.withColumn("_rn_hot", F.row_number().over(Window.partitionBy(*key, "_hot")
                                                             .orderBy("scheduled_at", "game_id")))
    hot = rows.where(F.col("_hot") == 1).withColumn("_island", F.col("_rn") - F.col("_rn_hot"))
    islands = hot.groupBy(*key, "_island").agg(F.count(F.lit(1)).alias("len"),
                                               F.min(F.struct("_rn", "game_id")).alias("first"))
    best = islands.groupBy(*key).agg(F.max(F.struct("len", F.negative(F.col("first._rn")).alias("neg"),
                                                    F.col("first.game_id").alias("g"))).alias("b"))
    return best.select(*key, F.col("b.len").cast("long").alias("longest"), F.col("b.g").alias("start_game_id"))
