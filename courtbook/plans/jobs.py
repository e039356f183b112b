"""Jobs over one data folder. Every function takes ``(spark, folder)`` and returns
the result as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtbook.operators import plays as P
from courtbook.operators import reports as R
from courtbook.operators import results as RS
from courtbook.operators import timeline as TL
from courtbook.operators import lineups as LU
from courtbook.operators import audits as AU
from courtbook.operators import season as SE
from courtbook.operators import ratings as RT
from courtbook.operators import approx as AP
from courtbook.operators import similarity as SM
from courtbook.operators import models as ML
from courtbook.operators import export as EX
from courtbook.operators import efficiency as EF
from courtbook.operators import book as BK
from courtbook.operators import nightly as NI
from courtbook.operators.corrections import postgame_corrections as _postgame_corrections
from courtbook.operators.stats import stat_sheet as _stat_sheet
from courtbook.plans.context import JobContext
from courtbook.session import fresh_dir
from courtbook.sources import pages as PG
from courtbook.sources import sinks


# ---- schedule and play log -------------------------------------------------

def schedule_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current schedule row of every game with its local game day."""
    return JobContext(spark, folder).schedule


def feed_to_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered, parsed play log of every game in the commentary feed."""
    return JobContext(spark, folder).feed_plays


def pages_to_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Play log parsed from stored period pages of games without a feed."""
    ctx = JobContext(spark, folder)
    return P.page_play_log(ctx.t.game_pages, ctx.schedule, ctx.t.play_feed)


def stat_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric measures of every play of the play log."""
    return _stat_sheet(JobContext(spark, folder).plays)


# ---- pages -------------------------------------------------------------------

def latest_page_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot to parse for every game and page tab, with fetch counts."""
    return PG.latest_page_snapshots(JobContext(spark, folder).t.game_pages)


def page_fetch_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Page tabs whose latest fetch failed or whose chosen snapshot is cut off."""
    return PG.page_fetch_errors(JobContext(spark, folder).t.game_pages)


def page_play_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Raw play cells of every chosen period page, in page order."""
    cells = PG.page_play_cells(JobContext(spark, folder).t.game_pages)
    return cells.select("game_id", "period", "pos", "n_items", "home", "clock", "away")


def game_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Teams and date of each game read from its stored box-score page."""
    ctx = JobContext(spark, folder)
    return PG.game_headers(PG.parsed_box_pages(ctx.t.game_pages), ctx.t.teams)


def page_box_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The four box-score tables of every chosen box page as rows of cells."""
    return PG.page_box_tables(PG.parsed_box_pages(JobContext(spark, folder).t.game_pages))


# ---- box scores --------------------------------------------------------------

def team_report(spark: SparkSession, folder: str) -> DataFrame:
    """Team box score of every game by period and in total."""
    return R.team_report(JobContext(spark, folder).plays)


def player_report(spark: SparkSession, folder: str) -> DataFrame:
    """Player box score by period and in total with playing time and plus-minus."""
    return R.player_report(JobContext(spark, folder).plays)


def playing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Playing time per player per period and per game from substitution clocks."""
    return R.playing_time(JobContext(spark, folder).plays)


def plus_minus(spark: SparkSession, folder: str) -> DataFrame:
    """Score margin of each player while on court, per period and per game."""
    return R.plus_minus(JobContext(spark, folder).plays)


def leading_scorer(plays: DataFrame) -> DataFrame:
    """One-row frame with the name of the player with most points overall (ties to the smaller name).

    Two global aggregates (partially aggregated), so no single-partition window.
    """
    totals = R.countable_plays(plays).groupBy("player").agg(F.sum("points").alias("pts"))
    best = totals.agg(F.max("pts").alias("pts"))  # exactly one row
    return totals.join(F.broadcast(best), "pts").agg(F.min("player").alias("player"))


def player_range_totals(spark: SparkSession, folder: str, player: str | None = None, start_q: str = "1Q",
                        start_t: str = "10:00", end_q: str = "4Q", end_t: str = "00:00") -> DataFrame:
    """A player's totals over a clock range in every game; without a name, those of the leading scorer."""
    if player is not None:
        return R.player_range_totals(JobContext(spark, folder).plays, player, start_q, start_t, end_q, end_t)
    ctx = JobContext(spark, folder, store_plays=True)
    cond = R.range_filter(start_q, start_t, end_q, end_t)
    rows = R.countable_plays(ctx.plays).where(cond).join(leading_scorer(ctx.plays), "player")
    agg = rows.groupBy("game_id", "team_id", "player").agg(*R.box_sum_exprs())
    return R.finish_box(agg).select("game_id", "team_id", "player", *R.BOX_COLUMNS)


def clutch_player_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Season totals of every player over the last five minutes of 4Q and overtime."""
    ctx = JobContext(spark, folder)
    return R.clutch_player_totals(ctx.plays, ctx.schedule)


def season_player_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Season totals of every player across all games."""
    ctx = JobContext(spark, folder)
    return R.season_player_totals(ctx.player_totals, ctx.schedule)


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten leading scorers of each season, ties kept."""
    return R.top_scorers(season_player_totals(spark, folder))


# ---- results and score flow ------------------------------------------------


def _results(ctx: JobContext) -> DataFrame:
    return RS.game_results(ctx.plays, ctx.schedule)


def game_results(spark: SparkSession, folder: str) -> DataFrame:
    """Final score, winner and overtime of every game, from the commentary."""
    return _results(JobContext(spark, folder))


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Season standings with wins, losses, points and rank."""
    ctx = JobContext(spark, folder)
    return RS.team_standings(_results(ctx), ctx.schedule)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Season series between every pair of teams that met."""
    ctx = JobContext(spark, folder)
    return RS.head_to_head(_results(ctx), ctx.schedule)


def home_away_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away records of each team per season."""
    ctx = JobContext(spark, folder)
    return RS.home_away_splits(_results(ctx), ctx.schedule)


def quarter_scoring_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average points scored and conceded per period by each team and season."""
    ctx = JobContext(spark, folder)
    return RS.quarter_scoring_profile(R.team_report(ctx.plays, ordered=False), ctx.schedule)


def score_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Running score of every game after each scoring play."""
    return TL.score_timeline(JobContext(spark, folder).plays)


def lead_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Lead changes and ties in every game."""
    return TL.lead_changes(TL.score_timeline(JobContext(spark, folder).plays))


def largest_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's largest lead in every game and when it was first reached."""
    return TL.largest_leads(TL.score_timeline(JobContext(spark, folder).plays))


def scoring_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The longest unanswered scoring run in every game."""
    return TL.scoring_runs(TL.score_timeline(JobContext(spark, folder).plays))


def second_chance_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points after a team's own offensive rebounds, per game and period."""
    return TL.second_chance_points(JobContext(spark, folder).plays)


def scoring_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Points per team in each minute of game time."""
    return TL.scoring_by_minute(JobContext(spark, folder).plays)


# ---- lineups, stints, assists, streaks -------------------------------------

def on_court_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's continuous stretches on court."""
    return LU.on_court_stints(JobContext(spark, folder).plays)


def lineup_plus_minus(spark: SparkSession, folder: str) -> DataFrame:
    """Points scored and allowed by each five-player unit."""
    return LU.lineup_plus_minus(JobContext(spark, folder).plays)


def player_on_off(spark: SparkSession, folder: str) -> DataFrame:
    """Team margin with each player on and off court, per game."""
    return LU.player_on_off(JobContext(spark, folder).player_totals)


def assist_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Passer and scorer pairs per season."""
    ctx = JobContext(spark, folder)
    return LU.assist_pairs(ctx.plays, ctx.schedule)


def player_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive ten-point games per player and season."""
    ctx = JobContext(spark, folder)
    return LU.player_streaks(ctx.player_totals, ctx.schedule)


# ---- audits ------------------------------------------------------------------

def feed_redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each game's feed was repeated, duplicated or corrected."""
    return AU.feed_redelivery_audit(JobContext(spark, folder).t.play_feed)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Feed messages that arrived more than four hours after tip-off."""
    ctx = JobContext(spark, folder)
    return AU.late_messages(ctx.t.play_feed, ctx.schedule)


def parse_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and messages that could not be parsed or placed, by game and kind."""
    ctx = JobContext(spark, folder)
    return AU.parse_error_report(ctx.plays, ctx.t.play_feed)


def unknown_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Actions outside the known vocabulary."""
    return AU.unknown_actions(JobContext(spark, folder).plays)


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Player names written in more than one way."""
    return AU.name_variants(JobContext(spark, folder).t.play_feed)


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Names used by players of different teams in a season."""
    ctx = JobContext(spark, folder)
    return AU.name_collisions(ctx.plays, ctx.schedule)


def foul_outs(spark: SparkSession, folder: str) -> DataFrame:
    """Players who fouled out, and when."""
    return AU.foul_outs(JobContext(spark, folder).plays_full)


def substitution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Players whose substitutions do not alternate IN and OUT."""
    return AU.substitution_audit(JobContext(spark, folder).plays)


def clock_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Plays whose clock runs backwards against play order."""
    return AU.clock_order_audit(JobContext(spark, folder).plays)


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sources available for every game and whether it can be reported."""
    ctx = JobContext(spark, folder)
    return AU.coverage_report(ctx.schedule, ctx.t.game_pages, ctx.t.play_feed)


# ---- season box tables --------------------------------------------------------

def season_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year label of every season from its games' page dates."""
    ctx = JobContext(spark, folder)
    return SE.season_labels(PG.game_headers(PG.parsed_box_pages(ctx.t.game_pages), ctx.t.teams), ctx.schedule)


def _season_box(ctx: JobContext) -> DataFrame:
    return SE.season_box_table(ctx.parsed_box_pages, ctx.schedule)


def season_box_table(spark: SparkSession, folder: str) -> DataFrame:
    """Season table of published player box scores from every game's box page."""
    return _season_box(JobContext(spark, folder))


def season_completeness_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each season's box-score table is complete enough to publish."""
    ctx = JobContext(spark, folder)
    return SE.season_completeness_gate(_season_box(ctx), ctx.t.seasons)


def box_score_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Published box-score text as typed numbers per player and game."""
    return SE.box_score_typed(_season_box(JobContext(spark, folder)))


def box_score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where the published box score disagrees with the commentary's totals."""
    ctx = JobContext(spark, folder)
    typed = SE.box_score_typed(_season_box(ctx))
    return SE.box_score_reconciliation(ctx.player_totals, typed, ctx.t.teams)


# ---- ratings, sketches, similarity -----------------------------------------


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Elo team ratings per league, updated game by game in date order."""
    ctx = JobContext(spark, folder)
    return RT.elo_ratings(_results(ctx), ctx.schedule, ctx.t.teams)


def massey_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares point-margin team ratings per season."""
    ctx = JobContext(spark, folder)
    return RT.massey_ratings(_results(ctx), ctx.schedule)


def win_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk rank of teams on the season's who-beat-whom graph."""
    ctx = JobContext(spark, folder)
    return RT.win_graph_rank(_results(ctx), ctx.schedule)


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct players per season."""
    ctx = JobContext(spark, folder)
    return AP.approx_distinct_players(ctx.plays, ctx.schedule)


def approx_points_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distribution of player points per game per season."""
    ctx = JobContext(spark, folder)
    return AP.approx_points_quantiles(ctx.player_totals, ctx.schedule)


def approx_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of repeated-delivery lag per game."""
    return AP.approx_delivery_lag(JobContext(spark, folder).t.play_feed)


def player_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Five most similar player-seasons of every player-season."""
    return SM.player_similarity(season_player_totals(spark, folder))


# ---- models ------------------------------------------------------------------


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Home win probability at every play, learned on training games and applied to all."""
    return ML.win_probability_model(JobContext(spark, folder).plays)


def shot_make_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each shot attempt is made, learned on training games."""
    ctx = JobContext(spark, folder)
    return ML.shot_make_model(ctx.plays, ctx.schedule)


def player_role_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Playing roles of player-seasons by clustering per-game profiles."""
    return ML.player_role_clusters(season_player_totals(spark, folder))


# ---- export ------------------------------------------------------------------


def wide_play_log(spark: SparkSession, folder: str) -> DataFrame:
    """The play log in the wide sheet form with '-' for empty cells."""
    ctx = JobContext(spark, folder)
    return EX.wide_play_log(ctx.plays, ctx.t.teams)


def team_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Possessions, pace and points scored and allowed per 100 possessions, per team and game."""
    return EF.team_efficiency(JobContext(spark, folder).plays)


def game_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every planned game of every season and which sources hold it."""
    from courtbook.operators.schedule import game_manifest as manifest
    ctx = JobContext(spark, folder)
    return manifest(ctx.t.seasons, ctx.schedule, ctx.t.game_pages, ctx.t.play_feed)


def player_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's game-by-game line with running season averages."""
    ctx = JobContext(spark, folder)
    return R.player_game_log(ctx.player_totals, ctx.schedule)


# ---- stored play log -----------------------------------------------------------


def nightly_update(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Bring a stored play log up to date and return its log of changed games.

    Without the root folder of an existing ``store``, a new one is made from all that has arrived.
    """
    ctx = JobContext(spark, folder)
    store = store or fresh_dir(spark, "nightly")
    NI.update(spark, store, ctx.t.play_feed, ctx.t.game_pages, ctx.schedule)
    return NI.change_log(spark, store)


def game_book(spark: SparkSession, folder: str, game_id: str | None = None, season_key: str | None = None,
              plays: str | None = None, sheets: str | None = None) -> DataFrame:
    """Team and player lines of one game or season (default: the latest game) from a stored play log.

    ``plays`` is the path of the stored play log; without one, it is stored first. With a path
    ``sheets``, the chosen games' plays are also written there as a sheet per game day.
    """
    ctx = JobContext(spark, folder)
    if plays is None:
        plays = fresh_dir(spark, "play-log")
        sinks.write_plays(spark, ctx.plays, plays)
    stored = spark.read.schema(ctx.plays.schema).parquet(plays)
    chosen = BK.plays_of(stored, BK.chosen_games(stored, ctx.schedule, game_id, season_key))
    if sheets is not None:
        BK.write_game_sheets(spark, chosen, ctx.t.teams, sheets)
    return BK.game_book(chosen)


# ---- corrections, gaps and official figures -------------------------------------


def postgame_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Player figures that changed after game night."""
    ctx = JobContext(spark, folder)
    return _postgame_corrections(ctx.t.play_feed, ctx.schedule)


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Commentary events that never arrived, as ranges."""
    return AU.feed_gaps(JobContext(spark, folder).t.play_feed)


def published_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Published box scores that don't add up."""
    return SE.published_totals_check(PG.parsed_box_pages(JobContext(spark, folder).t.game_pages))


def official_player_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One trusted line per player and game."""
    ctx = JobContext(spark, folder)
    return SE.official_player_lines(ctx.parsed_box_pages, ctx.player_totals, ctx.schedule)


# ---- rotations and adjusted margins ------------------------------------------------


def substitution_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The game minutes at which each player usually enters and leaves."""
    ctx = JobContext(spark, folder)
    return LU.substitution_patterns(LU.on_court_stints(ctx.plays), ctx.schedule)


def adjusted_plus_minus(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's effect on the margin, adjusted for the others on court."""
    ctx = JobContext(spark, folder)
    return RT.adjusted_plus_minus(LU.on_court_stretches(ctx.plays), ctx.schedule)
