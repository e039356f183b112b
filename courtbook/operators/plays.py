"""The play log: one ordered, parsed row per commentary play of every game.

Both inputs, the delivered feed messages and the cells of stored period pages,
are reduced to the same raw shape ``(game_id, period, event_no, home_text,
clock, away_text)`` and go through the same parsing expressions:

* the side whose cleaned text is non-empty wins (home first);
* ``5반칙`` tokens are dropped; one token left makes a note, otherwise the last
  token is the action and the rest the player's name;
* ``파울자유투`` counts as ``파울``; ``교체(IN)``/``교체(OUT)`` become action ``교체``
  with ``sub`` IN/OUT; any other ``교체`` action is a ``sub`` parse error;
* a clock that is not ``MM:SS`` is a ``clock`` parse error.

``seq`` numbers a game's plays 1.. by period and event number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtbook import vocabulary as V
from courtbook.functions.clock import clock_seconds, period_number
from courtbook.functions.text import clean_text
from courtbook.session import tasks_for

PLAY_LOG_COLUMNS = ["game_id", "game_date", "seq", "period", "period_no", "event_no", "clock",
                    "clock_s", "side", "team_id", "player", "action", "sub", "note", "parse_error"]

# Winner order: received_at, then msg_id, then the payload itself.
RAW_PAYLOAD = ["received_at", "msg_id", "home_text", "clock", "away_text"]
EVENT_KEY = ["game_id", "period", "event_no"]

MESSAGES_PER_TASK, PAGES_PER_TASK = 100_000, 1_000


def play_tasks(play_feed: DataFrame, game_pages: DataFrame | None = None) -> int:
    """How many tasks share the plays of these tables; it grows with their rows.

    Left alone, Spark merges shuffle partitions up to a compressed size, and plays take many times that
    while they are sorted. Counting the rows of a stored table reads only its footers.
    """
    shares = play_feed.count() // MESSAGES_PER_TASK
    if game_pages is not None:
        shares += game_pages.count() // PAGES_PER_TASK
    return tasks_for(play_feed.sparkSession, shares)


def feed_winners(play_feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """The winning delivery of every event key ``(game_id, period, event_no)``.

    The latest ``received_at`` wins, ties to the larger ``msg_id``; deliveries
    equal in both are ordered by their texts and clock (nulls lowest) so the
    choice never depends on partitioning. Rows with a
    null period cannot be placed and are left out (see :func:`feed_quarantine`).
    A game's events spread over all tasks, so a game that is sent again many
    times does not land in one of them.
    """
    ranked = (play_feed.where(F.col("period").isNotNull())
              .repartition(tasks or play_tasks(play_feed), *EVENT_KEY)
              .groupBy(*EVENT_KEY)
              .agg(F.max(F.struct(*RAW_PAYLOAD)).alias("w")))
    return ranked.select("game_id", "period", "event_no", *[F.col(f"w.{c}").alias(c) for c in RAW_PAYLOAD])


def feed_quarantine(play_feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be placed in a game because their period is null."""
    return play_feed.where(F.col("period").isNull())


def strict_checked(plays: DataFrame) -> DataFrame:
    """Fail the job on the first play with a parse error instead of flagging it."""
    return plays.withColumn("parse_error", F.when(
        F.col("parse_error").isNotNull(),
        F.raise_error(F.concat(F.lit("unparsable play: "), F.col("game_id"), F.lit(" "),
                               F.col("parse_error")))).otherwise(F.col("parse_error")).cast("string"))


def parse_raw_plays(raw: DataFrame, cell_ok: str | None = None) -> DataFrame:
    """Parse raw ``home_text``/``clock``/``away_text`` into the play columns.

    Keeps every input column and adds ``side, text, tokens, player, action,
    sub, note, clock_s, period_no, parse_error, fouled_out``. Rows where neither
    side has text get a null ``side`` (callers drop them). With ``cell_ok`` the
    named boolean column marks cells that had the expected shape; other cells
    keep a row with ``parse_error = 'cell'`` and nulls elsewhere.
    """
    # A text is non-empty after cleaning exactly when it holds a non-white-space
    # character, so only the chosen side needs the full cleaning.
    side = (F.when(F.col("home_text").rlike(r"(?U)\S"), F.lit("home"))
             .when(F.col("away_text").rlike(r"(?U)\S"), F.lit("away")))
    df = raw.withColumn("side", side)
    df = df.withColumn("text", clean_text(F.when(F.col("side") == "home", F.col("home_text"))
                                           .when(F.col("side") == "away", F.col("away_text"))))
    tokens = F.split(F.col("text"), " ")
    df = df.withColumn("tokens", tokens)
    kept = F.filter(F.col("tokens"), lambda t: t != V.FOULED_OUT)
    df = df.withColumn("_kept", kept).withColumn("_n", F.size("_kept"))
    last = F.when(F.col("_n") >= 2, F.element_at("_kept", -1))
    player = F.when(F.col("_n") >= 2, F.array_join(F.slice("_kept", F.lit(1), F.col("_n") - 1), " "))
    action = (F.when(last == V.FOUL_FREE_THROWS, F.lit(V.FOUL))
               .when(last.isin(V.SUB_IN, V.SUB_OUT), F.lit(V.SUBSTITUTION))
               .otherwise(last))
    sub = F.when(last == V.SUB_IN, F.lit("IN")).when(last == V.SUB_OUT, F.lit("OUT"))
    sub_error = last.contains(V.SUBSTITUTION) & ~last.isin(V.SUB_IN, V.SUB_OUT)
    clock_s = clock_seconds(F.col("clock"))
    parse_error = (F.when(sub_error, F.lit("sub"))
                    .when(clock_s.isNull(), F.lit("clock")))
    df = (df.withColumn("player", player)
            .withColumn("action", action)
            .withColumn("sub", sub)
            .withColumn("note", F.when(F.col("side").isNotNull() & (F.col("_n") <= 1), F.col("text")))
            .withColumn("clock_s", clock_s)
            .withColumn("parse_error", parse_error)
            .withColumn("period_no", period_number(F.col("period")))
            .withColumn("fouled_out", F.array_contains("tokens", V.FOULED_OUT) & F.col("player").isNotNull()))
    if cell_ok is not None:
        bad = ~F.col(cell_ok)
        nulls = {c: F.when(~bad, F.col(c)) for c in
                 ["side", "text", "player", "action", "sub", "note", "clock", "clock_s"]}
        df = df.withColumns(nulls)
        df = (df.withColumn("parse_error", F.when(bad, F.lit("cell")).otherwise(F.col("parse_error")))
                .withColumn("fouled_out", F.when(bad, F.lit(False)).otherwise(F.col("fouled_out"))))
    return df.drop("_kept", "_n")


def attach_teams(parsed: DataFrame, schedule: DataFrame, with_date: bool = True) -> DataFrame:
    """Add ``team_id`` (the side's team in the current schedule row) and, if asked, ``game_date``."""
    sched_cols = [F.col("game_id"), F.col("home_team_id").alias("_home_id"),
                  F.col("away_team_id").alias("_away_id")]
    if with_date:
        sched_cols.append(F.col("game_date"))
    df = parsed.join(schedule.select(*sched_cols), "game_id", "left")
    df = df.withColumn("team_id", F.when(F.col("side") == "home", F.col("_home_id"))
                                    .when(F.col("side") == "away", F.col("_away_id")))
    return df.drop("_home_id", "_away_id")


def number_plays(df: DataFrame) -> DataFrame:
    """``seq`` = 1.. per game in (period_no, event_no) order. Shuffles by ``game_id`` only."""
    w = Window.partitionBy("game_id").orderBy("period_no", "event_no")
    return df.withColumn("seq", F.row_number().over(w).cast("long"))


def feed_play_log_full(play_feed: DataFrame, schedule: DataFrame, tasks: int | None = None) -> DataFrame:
    """Feed play log with helper columns (``received_at``, ``msg_id``, ``fouled_out``, ``text``)."""
    tasks = tasks or play_tasks(play_feed)
    raw = feed_winners(play_feed, tasks).repartition(tasks, "game_id")
    parsed = parse_raw_plays(raw).where(F.col("side").isNotNull())
    return number_plays(attach_teams(parsed, schedule))


def feed_play_log(play_feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """The play log of every game in the feed, in the published column order."""
    return feed_play_log_full(play_feed, schedule).select(*PLAY_LOG_COLUMNS)


def page_play_log_full(game_pages: DataFrame, schedule: DataFrame, play_feed: DataFrame,
                       tasks: int | None = None) -> DataFrame:
    """Play log parsed from the chosen period pages of games that have no feed.

    Pages list plays newest first, so ``event_no`` numbers a period's cells
    1.. from the last cell on the page to the first. A cell without exactly
    three ``<li>`` keeps a row flagged ``parse_error = 'cell'``.
    """
    from courtbook.sources.pages import page_date, page_play_cells

    cells = page_play_cells(game_pages, skip_games=play_feed)
    raw = cells.select(
        "game_id", "period",
        (F.col("n_cells") - F.col("pos")).alias("event_no"),
        F.col("home").alias("home_text"), "clock", F.col("away").alias("away_text"),
        (F.col("n_items") == 3).alias("cell_ok"),
        page_date(F.col("date_text")).alias("game_date"),
        F.lit(None).cast("long").alias("msg_id"), F.lit(None).cast("timestamp").alias("received_at"))
    raw = raw.repartition(tasks or play_tasks(play_feed, game_pages), "game_id")
    parsed = parse_raw_plays(raw, cell_ok="cell_ok")
    parsed = parsed.where(F.col("side").isNotNull() | (F.col("parse_error") == "cell")).drop("cell_ok")
    return number_plays(attach_teams(parsed, schedule, with_date=False))


def page_play_log(game_pages: DataFrame, schedule: DataFrame, play_feed: DataFrame) -> DataFrame:
    """The page-derived play log in the published column order."""
    return page_play_log_full(game_pages, schedule, play_feed).select(*PLAY_LOG_COLUMNS)


FULL_EXTRA_COLUMNS = ["text", "fouled_out", "msg_id", "received_at"]


def play_log_full(play_feed: DataFrame, game_pages: DataFrame, schedule: DataFrame,
                  include_ot: bool = True, strict: bool = False) -> DataFrame:
    """Feed and page play logs together, with helper columns.

    ``include_ot=False`` leaves overtime out; ``strict=True`` fails on any parse error.
    """
    cols = PLAY_LOG_COLUMNS + FULL_EXTRA_COLUMNS
    tasks = play_tasks(play_feed, game_pages)  # the same for both, so that their union needs no further shuffle
    feed = feed_play_log_full(play_feed, schedule, tasks).select(*cols)
    pages = page_play_log_full(game_pages, schedule, play_feed, tasks).select(*cols)
    log = feed.unionByName(pages)
    if not include_ot:
        log = log.where(F.col("period") != "OT")
    return strict_checked(log) if strict else log


def play_log(play_feed: DataFrame, game_pages: DataFrame, schedule: DataFrame) -> DataFrame:
    """The play log of every game, from the feed where it exists, else from stored period pages."""
    return play_log_full(play_feed, game_pages, schedule).select(*PLAY_LOG_COLUMNS)
