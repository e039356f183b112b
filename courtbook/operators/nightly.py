"""The nightly update: a stored play log that follows the feed and the stored pages day by day.

``update`` takes everything that arrived since the last run, works out which plays each day changed,
and rewrites the stored plays and reports of the changed games. One run may cover any number of days;
the log has the same rows as with one run per day.

How a day's changes are found: an event's state after a day is the newest delivery or page snapshot
of that day, since later days only bring newer ones. So each event has one row per day on which it
arrived, and comparing it with its previous row tells whether a play was added, changed or removed.
Pages count until the first message of their game.

Under the root folder:

* ``messages/``, ``snapshots/``: newest delivery of each event, and parsed pages, per day of arrival;
* ``changes/``: the log;
* ``plays/``, ``team_report/``, ``player_report/``: by game day;
* ``runs/``: the last day that each run covered, written last.

A run that stopped half way is repeated: it reads the same days again and overwrites what it left,
since the first three tables have a folder for each run, named by its first day (``run_from``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from courtbook.operators import plays as P
from courtbook.operators.reports import player_report, team_report
from courtbook.operators.schedule import LOCAL_OFFSET_SECONDS, local_date
from courtbook.operators.upsert import newest_deliveries, of_games, season_folder
from courtbook.session import materialize, release
from courtbook.sources import pages as PG
from courtbook.sources import sinks

COMPARED = ["clock", "side", "team_id", "player", "action", "sub", "note", "parse_error"]
CHANGES_SCHEMA = "run_day date, game_id string, added long, changed long, removed long"


def _start_of(day: dt.date) -> F.Column:
    """The moment at which a local day starts."""
    midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) - dt.timedelta(seconds=LOCAL_OFFSET_SECONDS)
    return F.lit(midnight)


def _arrived(rows: DataFrame, at: str, since: dt.date | None, until: dt.date | None) -> DataFrame:
    if since:
        rows = rows.where(F.col(at) >= _start_of(since))
    if until:
        rows = rows.where(F.col(at) < _start_of(until + dt.timedelta(days=1)))
    return rows.withColumn("run_day", local_date(F.col(at)))


def daily_snapshots(game_pages: DataFrame) -> DataFrame:
    """The newest good snapshot of each period page per ``run_day``, parsed."""
    pages = game_pages.where(F.col("tab").isin(*PG.PERIOD_TABS) & PG.good_fetch())
    return PG.parsed_period_pages(PG.newest_pages(pages, "tab", "run_day").select("game_id", "tab", "run_day", "html"))


def event_states(messages: DataFrame, snapshots: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every event's state after each day that touched it: the play-log columns, and ``present``.

    ``messages`` and ``snapshots`` hold at most one row per event or page and ``run_day``.
    """
    first_message = messages.groupBy("game_id").agg(F.min("run_day").alias("feed_from"))
    from_feed = messages.where(F.col("period").isNotNull()).select(
        "game_id", "period", "event_no", "run_day", F.lit(1).alias("source"), "home_text", "clock", "away_text",
        F.lit(True).alias("cell_ok"), F.lit(None).cast("date").alias("page_day"))
    tab = Window.partitionBy("game_id", "tab")
    pages = (snapshots.withColumn("longest", F.max(F.size("cells")).over(tab)).join(first_message, "game_id", "left")
             .withColumn("replaced", F.col("feed_from") <= F.col("run_day")))
    # The day of the first message takes the place of all later snapshots, and ends every page event.
    last = pages.where(F.col("feed_from").isNotNull()).groupBy("game_id", "tab", "longest", F.col("feed_from").alias("run_day")).agg(
        F.lit(None).cast("string").alias("date_text"), F.lit(None).cast("array<array<string>>").alias("cells"))
    pages = pages.where(F.coalesce(~F.col("replaced"), F.lit(True))).select(*last.columns).unionByName(last)
    # Events are numbered from a page's end, so a longer page adds events and a shorter one lacks them.
    events = pages.where("longest > 0").withColumn("event_no", F.explode(F.sequence(F.lit(1), F.col("longest"))))
    texts = F.when(F.size("cells") >= F.col("event_no"), F.get("cells", F.size("cells") - F.col("event_no")))
    events = events.withColumn("texts", texts)
    from_pages = events.select(
        "game_id", F.col("tab").alias("period"), "event_no", "run_day", F.lit(0).alias("source"), *PG.cell_texts(F.col("texts")),
        (F.col("texts").isNull() | (F.size("texts") == 3)).alias("cell_ok"), PG.page_date(F.col("date_text")).alias("page_day"))
    from_pages = from_pages.withColumnsRenamed({"home": "home_text", "away": "away_text"})
    raw = from_feed.unionByName(from_pages).repartition(P.play_tasks(messages, snapshots), "game_id")
    newest = F.max(F.struct("source", "home_text", "clock", "away_text", "cell_ok", "page_day")).alias("s")
    raw = raw.groupBy("game_id", "period", "event_no", "run_day").agg(newest).select("game_id", "period", "event_no", "run_day", "s.*")
    parsed = P.attach_teams(P.parse_raw_plays(raw, cell_ok="cell_ok"), schedule)
    present = F.col("side").isNotNull() | F.col("parse_error").eqNullSafe("cell")
    day = F.when(F.col("source") == 1, F.col("game_date")).otherwise(F.col("page_day"))
    return parsed.select("game_id", day.alias("game_date"), "period", "period_no", "event_no", "clock", "clock_s", "side", "team_id",
                         "player", "action", "sub", "note", "parse_error", "run_day", present.alias("present"))


def daily_changes(states: DataFrame, since: dt.date | None) -> DataFrame:
    """Plays added, changed and removed per ``run_day`` and game from ``since`` on; ``moved`` counts
    plays of which only the game's date changed."""
    event = Window.partitionBy("game_id", "period", "event_no").orderBy("run_day")
    now, before = F.struct(*COMPARED), F.lag(F.struct("present", "game_date", F.struct(*COMPARED).alias("play"))).over(event)
    rows = states.withColumn("now", now).withColumn("before", before)
    was = F.coalesce("before.present", F.lit(False))
    differs = ~F.col("now").eqNullSafe(F.col("before.play"))
    count = lambda condition: F.sum(condition.cast("long"))
    rows = rows.where(F.col("run_day") >= since) if since else rows
    both = F.col("present") & was
    return rows.groupBy("run_day", "game_id").agg(
        count(F.col("present") & ~was).alias("added"), count(both & differs).alias("changed"), count(~F.col("present") & was).alias("removed"),
        count(both & ~differs & ~F.col("game_date").eqNullSafe(F.col("before.game_date"))).alias("moved"),
    ).where("added + changed + removed + moved > 0")


def plays_after(states: DataFrame) -> DataFrame:
    """The play log that the last day's states make up."""
    newest = Window.partitionBy("game_id", "period", "event_no").orderBy(F.desc("run_day"))
    rows = states.withColumn("age", F.row_number().over(newest)).where("age = 1 and present")
    return P.number_plays(rows).select(*P.PLAY_LOG_COLUMNS)


def last_day(spark: SparkSession, root: str) -> dt.date | None:
    """The last day that the stored play log covers."""
    if not sinks.table_exists(spark, f"{root}/runs"):
        return None
    return spark.read.parquet(f"{root}/runs").agg(F.max("until")).first()[0]


def _stored(spark: SparkSession, path: str, fresh: DataFrame, games: DataFrame, since: dt.date | None) -> DataFrame:
    """The rows of some games from days before ``since``, with the fresh rows that follow them."""
    if since is None or not sinks.table_exists(spark, path):
        return fresh
    earlier = spark.read.parquet(path).where(F.col("run_from") < since)
    return of_games(earlier, games).select(*fresh.columns).unionByName(fresh)


def update(spark: SparkSession, root: str, play_feed: DataFrame, game_pages: DataFrame, schedule: DataFrame,
           until: dt.date | None = None) -> None:
    """Bring the store up to the end of local day ``until``, which must be over (default: all that has arrived)."""
    done = last_day(spark, root)
    since = done + dt.timedelta(days=1) if done else None
    delivered = _arrived(play_feed, "received_at", since, until)
    delivered = delivered.repartition(P.play_tasks(delivered), *P.EVENT_KEY)
    messages = materialize(newest_deliveries(delivered, "run_day"), "messages")
    snapshots = materialize(daily_snapshots(_arrived(game_pages, "fetched_at", since, until)), "snapshots")
    arrived = messages.select("game_id", "run_day").unionByName(snapshots.select("game_id", "run_day"))
    games = materialize(arrived.select("game_id").distinct(), "games")
    last = until or arrived.agg(F.max("run_day")).first()[0]
    if last is None:
        return
    states = materialize(event_states(_stored(spark, f"{root}/messages", messages, games, since),
                                      _stored(spark, f"{root}/snapshots", snapshots, games, since), schedule), "states")
    tasks = P.play_tasks(states)
    changes = materialize(daily_changes(states.repartition(tasks, "game_id"), since), "changes")
    changed = materialize(changes.select("game_id").distinct(), "changed")
    plays = materialize(plays_after(states.join(changed, "game_id", "left_semi").repartition(tasks, "game_id")), "plays")
    sinks.write_plays(spark, plays, f"{root}/plays", changed)
    sinks.write_report(spark, team_report(plays, ordered=False, keep_date=True), f"{root}/team_report", changed)
    sinks.write_report(spark, player_report(plays.repartition(tasks, "game_id"), ordered=False, keep_date=True), f"{root}/player_report", changed)
    log = changes.where("added + changed + removed > 0").drop("moved")
    for name, rows in (("messages", messages), ("snapshots", snapshots), ("changes", log)):
        rows = rows.withColumns({"run_from": F.lit(since or dt.date(1970, 1, 1)), "season": season_folder()})
        (rows.repartitionByRange(tasks, "season", "game_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("run_from", "season").parquet(f"{root}/{name}"))
    spark.range(1).select(F.lit(last).alias("until")).write.mode("append").parquet(f"{root}/runs")
    for stored in (messages, snapshots, games, states, changes, changed, plays):
        release(stored)


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """The plays that each day added, changed and removed, per game."""
    if not sinks.table_exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], CHANGES_SCHEMA)
    return spark.read.parquet(f"{root}/changes").select("run_day", "game_id", "added", "changed", "removed")
