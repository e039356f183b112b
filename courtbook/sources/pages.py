"""Stored game pages: picking the snapshot to parse, and extracting headers, play
cells and box-score tables from it.

Snapshots are chosen per (game_id, tab) among shares of its re-fetches first, so
these never pile up in one task. Only chosen snapshots are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtbook import vocabulary as V
from courtbook.session import tasks_for
from courtbook.sources import page_xml as X

PERIOD_TABS = list(V.PERIODS)
BOX_TAB = "box"
SNAPSHOTS_PER_TASK, REFETCH_SHARES = 1_000, 16
BOX_TABLES = [(side, part) for side in ("home", "away") for part in ("names", "stats")]


def good_fetch() -> F.Column:
    """A usable snapshot: HTTP 200 with non-empty HTML."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)


def latest_page_snapshots(game_pages: DataFrame) -> DataFrame:
    """Per (game_id, tab): the latest good snapshot (ties to the larger page_id) and fetch counts."""
    agg = game_pages.groupBy("game_id", "tab").agg(
        F.max(F.when(good_fetch(), F.struct("fetched_at", "page_id"))).alias("c"),
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(F.when(good_fetch(), 0).otherwise(1)).cast("long").alias("error_fetches"),
    )
    return agg.select("game_id", "tab", F.col("c.page_id").alias("page_id"),
                      F.col("c.fetched_at").alias("fetched_at"), "snapshots", "error_fetches")


def newest_pages(pages: DataFrame, *keys: str) -> DataFrame:
    """The latest of ``pages`` for each ``game_id`` and ``keys`` (ties to the larger page_id), with its HTML.

    The HTML travels through the aggregates that choose it. They sort it, so pages are dealt out by
    their number before: no task sorts all of a large file or of a merged partition.
    """
    tasks = tasks_for(pages.sparkSession, pages.count() // SNAPSHOTS_PER_TASK)
    keys = ["game_id", *keys]
    share = F.pmod("page_id", F.lit(REFETCH_SHARES)).alias("share")
    shares = pages.select(*keys, share, F.struct("fetched_at", "page_id", "html").alias("p")).repartition(tasks, *keys, "share")
    newest = shares.groupBy(*keys, "share").agg(F.max("p").alias("p")).repartition(tasks, "game_id")
    return newest.groupBy(*keys).agg(F.max("p").alias("p")).select(*keys, "p.*")


def chosen_pages(game_pages: DataFrame, tabs: list[str], skip_games: DataFrame | None = None) -> DataFrame:
    """The chosen snapshot of each (game_id, tab) among ``tabs``, with its HTML.

    ``skip_games`` (a ``game_id`` column) leaves games out.
    """
    newest = newest_pages(game_pages.where(F.col("tab").isin(*tabs) & good_fetch()), "tab")
    if skip_games is not None:
        skipped = skip_games.select("game_id").distinct().hint("shuffle_hash")  # a merge would sort the HTML once more
        newest = newest.join(skipped, "game_id", "left_anti")
    return newest


def page_fetch_errors(game_pages: DataFrame) -> DataFrame:
    """Tabs whose latest fetch failed, or whose chosen snapshot lacks its closing ``</html>``."""
    good = good_fetch()
    agg = game_pages.groupBy("game_id", "tab").agg(
        F.max(F.struct("fetched_at", "page_id", "http_status", F.coalesce(good, F.lit(False)).alias("good")))
         .alias("latest"),
        F.max(F.when(good, F.struct("fetched_at", "page_id", F.col("html").contains("</html>").alias("complete"))))
         .alias("chosen"),
        F.max(F.coalesce(good, F.lit(False))).alias("has_good"),
    )
    truncated = F.coalesce(F.col("chosen").isNotNull() & ~F.col("chosen.complete"), F.lit(False))
    return (agg.where(~F.col("latest.good") | truncated)
               .select("game_id", "tab", F.col("latest.http_status").alias("latest_status"),
                       truncated.alias("truncated"), "has_good"))


def parsed_period_pages(pages: DataFrame) -> DataFrame:
    """Chosen period pages with their ``date_text`` and ``cells`` (an array of texts per play)."""
    keys = [c for c in pages.columns if c != "html"]
    parsed = pages.select(*keys, X.page_tree(F.col("html"), X.PLAYS_SCHEMA).alias("page"))
    return parsed.select(*keys, X.date_text(F.col("page")).alias("date_text"), X.play_cells(F.col("page")).alias("cells"))


def parsed_box_pages(game_pages: DataFrame) -> DataFrame:
    """One row per chosen box page: header texts, date text and the four tables."""
    page = F.col("page")
    parsed = chosen_pages(game_pages, [BOX_TAB]).select("game_id", X.page_tree(F.col("html"), X.BOX_SCHEMA).alias("page"))
    return parsed.select("game_id", X.team_text(page, "home").alias("home_text"), X.team_text(page, "away").alias("away_text"),
                         X.date_text(page).alias("date_text"),
                         *[X.box_table(page, side, part).alias(f"{side}_{part}") for side, part in BOX_TABLES])


def page_play_cells(game_pages: DataFrame, skip_games: DataFrame | None = None) -> DataFrame:
    """Raw play cells of every chosen period page, in page order (``pos`` 0-based).

    Also returns ``n_cells`` (cells on the page) and the page's ``date_text``. The texts of a cell
    that doesn't have exactly three items are null. ``skip_games`` (a ``game_id`` column) removes
    games before any HTML is parsed.
    """
    parsed = parsed_period_pages(chosen_pages(game_pages, PERIOD_TABS, skip_games))
    cells = parsed.select("game_id", F.col("tab").alias("period"), "date_text", F.size("cells").alias("n_cells"),
                          F.posexplode_outer("cells").alias("pos", "texts")).where(F.col("pos").isNotNull())
    return cells.select("game_id", "period", "pos", F.size("texts").alias("n_items"), *cell_texts(F.col("texts")),
                        "n_cells", "date_text")


def cell_texts(texts: F.Column) -> list[F.Column]:
    """``home``, ``clock`` and ``away`` of a play cell; null unless it has exactly three items."""
    return [F.when(F.size(texts) == 3, F.get(texts, i)).alias(name) for i, name in enumerate(("home", "clock", "away"))]


def page_date(date_text: F.Column) -> F.Column:
    """``yyyy.MM.dd`` from the first ten characters of a page's date text; null if unparsable."""
    return F.try_to_date(F.substring(date_text, 1, 10), "yyyy.MM.dd")


def stripped(text: F.Column) -> F.Column:
    """The text without white space at both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def game_headers(box_pages: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams and date of each game read from its parsed box page, with team ids by exact name."""
    heads = box_pages.select("game_id", stripped(F.col("home_text")).alias("home_team"),
                             stripped(F.col("away_text")).alias("away_team"), page_date(F.col("date_text")).alias("game_date"))
    names = F.broadcast(teams.select("team_id", "team_name"))  # fixed-size dimension (one row per team)
    home = names.select(F.col("team_name").alias("home_team"), F.col("team_id").alias("home_team_id"))
    away = names.select(F.col("team_name").alias("away_team"), F.col("team_id").alias("away_team_id"))
    return (heads.join(home, "home_team", "left").join(away, "away_team", "left")
                 .select("game_id", "home_team", "away_team", "game_date", "home_team_id", "away_team_id"))


def page_box_tables(box_pages: DataFrame) -> DataFrame:
    """The four box-score tables of every parsed box page as rows of cells with flattened headers."""
    tables = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(part).alias("part"), F.col(f"{side}_{part}").alias("t"))
                       for side, part in BOX_TABLES])
    rows = box_pages.select("game_id", F.explode(tables).alias("x")).select(
        "game_id", "x.side", "x.part", F.col("x.t.headers").alias("headers"), F.posexplode_outer("x.t.rows").alias("row_no", "cells"))
    return rows.where(F.col("row_no").isNotNull()).select("game_id", "side", "part", "row_no", "headers", "cells")
