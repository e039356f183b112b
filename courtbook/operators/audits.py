"""Data-quality reports over the feed, the pages and the play log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtbook import vocabulary as V
from courtbook.functions.text import clean_text
from courtbook.operators.plays import feed_winners, parse_raw_plays
from courtbook.sources.pages import PERIOD_TABS, latest_page_snapshots, stripped

FEED_COLUMNS = ["msg_id", "game_id", "period", "event_no", "home_text", "clock", "away_text", "received_at"]


def feed_redelivery_audit(play_feed: DataFrame) -> DataFrame:
    """Per game: rows, exact duplicates, distinct messages, redeliveries and corrected events.

    Every aggregate is keyed by more than the game (or partially aggregated),
    so a game re-sent many times is spread over many tasks.
    """
    dup = (play_feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
                    .groupBy("game_id").agg(F.sum("n").alias("rows"),
                                            F.sum(F.col("n") - 1).alias("exact_duplicates")))
    msgs = (play_feed.groupBy("game_id", "msg_id").agg(F.lit(1).alias("one"))
                     .groupBy("game_id").agg(F.count(F.lit(1)).alias("msg_ids")))
    keys = (play_feed.where(F.col("period").isNotNull())
                     .groupBy("game_id", "period", "event_no")
                     .agg(F.countDistinct("msg_id").alias("m"),
                          F.countDistinct(F.struct("home_text", "clock", "away_text")).alias("t"))
                     .groupBy("game_id").agg(F.count(F.lit(1)).alias("event_keys"),
                                             F.sum(((F.col("m") > 1) | (F.col("t") > 1)).cast("long"))
                                              .alias("corrected_events")))
    out = dup.join(msgs, "game_id").join(keys, "game_id", "left")
    return out.select("game_id", F.col("rows").cast("long"), F.col("exact_duplicates").cast("long"),
                      F.col("msg_ids").cast("long"), (F.col("rows") - F.col("msg_ids")).cast("long").alias("redeliveries"),
                      F.coalesce("event_keys", F.lit(0)).cast("long").alias("event_keys"),
                      F.coalesce("corrected_events", F.lit(0)).cast("long").alias("corrected_events"))


def feed_gaps(play_feed: DataFrame) -> DataFrame:
    """Runs of event numbers that never arrived, per game and period.

    ``unplaced`` counts a run's numbers that arrived without a period. They are laid between the
    numbers that did arrive, so a gap of any length costs one row.
    """
    numbers = play_feed.where(F.col("event_no") >= 1).select("game_id", "period", "event_no").distinct()
    placed = numbers.where(F.col("period").isNotNull())
    loose = numbers.where(F.col("period").isNull()).drop("period").join(placed.select("game_id", "period").distinct(), "game_id")
    every = placed.withColumn("placed", F.lit(True)).unionByName(loose.withColumn("placed", F.lit(False)))
    every = every.groupBy("game_id", "period", "event_no").agg(F.max("placed").alias("placed"))
    order = Window.partitionBy("game_id", "period").orderBy("event_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = every.withColumns({
        "loose": F.sum((~F.col("placed")).cast("long")).over(order),
        "last": F.last(F.when(F.col("placed"), F.col("event_no")), ignorenulls=True).over(before)})
    every = every.where("placed").withColumns({"last": F.coalesce("last", F.lit(0)),
                                               "loose_before": F.coalesce(F.lag("loose").over(order), F.lit(0))})
    gaps = every.where(F.col("event_no") - F.col("last") > 1)
    return gaps.select("game_id", "period", (F.col("last") + 1).alias("first_event_no"), (F.col("event_no") - 1).alias("last_event_no"),
                       (F.col("event_no") - F.col("last") - 1).cast("long").alias("missing"),
                       (F.col("loose") - F.col("loose_before")).alias("unplaced"))


def late_messages(play_feed: DataFrame, schedule: DataFrame, lateness_hours: int = 4) -> DataFrame:
    """Feed rows received more than ``lateness_hours`` after their game's scheduled tip-off."""
    rows = play_feed.join(schedule.select("game_id", "scheduled_at"), "game_id")
    deadline_us = F.unix_micros("scheduled_at") + F.lit(lateness_hours * 3600 * 1_000_000)
    late_us = F.unix_micros("received_at") - deadline_us
    return (rows.where(late_us > 0)
                .select("msg_id", "game_id", "period", "event_no", "received_at",
                        F.floor(late_us / 1_000_000).cast("long").alias("delay_s")))


def parse_error_report(plays: DataFrame, play_feed: DataFrame) -> DataFrame:
    """Counts of plays and messages that could not be parsed or placed, by game and kind."""
    kinds = F.array(F.col("parse_error"), F.when(F.col("team_id").isNull(), F.lit("no_team")))
    from_plays = (plays.select("game_id", F.explode(kinds).alias("kind")).where(F.col("kind").isNotNull()))
    no_period = play_feed.where(F.col("period").isNull()).select("game_id", F.lit("no_period").alias("kind"))
    no_text = (parse_raw_plays(feed_winners(play_feed)).where(F.col("side").isNull())
               .select("game_id", F.lit("no_text").alias("kind")))
    allrows = from_plays.unionByName(no_period).unionByName(no_text)
    return allrows.groupBy("game_id", "kind").agg(F.count(F.lit(1)).alias("rows"))


def unknown_actions(plays: DataFrame) -> DataFrame:
    """Actions outside the known vocabulary with their play and game counts."""
    rows = plays.where(F.col("action").isNotNull() & ~F.col("action").isin(*V.KNOWN_ACTIONS))
    per_game = rows.groupBy("action", "game_id").agg(F.count(F.lit(1)).alias("n"))
    return per_game.groupBy("action").agg(F.sum("n").cast("long").alias("plays"),
                                          F.count(F.lit(1)).alias("games"))


def name_variants(play_feed: DataFrame) -> DataFrame:
    """Player names written in more than one raw form that clean to the same name."""
    raw = (F.when(F.col("home_text").rlike(r"(?U)\S"), F.col("home_text"))
            .when(F.col("away_text").rlike(r"(?U)\S"), F.col("away_text")))
    text = stripped(F.array_join(F.filter(F.split(raw, " "), lambda t: t != V.FOULED_OUT), " "))
    tokens = F.split(text, " ")
    n = F.size(tokens)
    raw_player = F.when(n >= 2, F.array_join(F.slice(tokens, F.lit(1), n - 1), " "))
    rows = play_feed.select(raw_player.alias("raw")).where(F.col("raw").isNotNull())
    forms = rows.groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    forms = forms.withColumn("clean_name", clean_text(F.col("raw")))
    out = forms.groupBy("clean_name").agg(F.array_sort(F.collect_list("raw")).alias("variants"),
                                          F.sum("n").cast("long").alias("rows"))
    return out.where(F.size("variants") >= 2)


def name_collisions(plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Names used by players of two or more teams in a season."""
    from courtbook.operators.stats import with_measures
    rows = with_measures(plays).where(F.col("countable")).join(
        schedule.select("game_id", "season_key"), "game_id")
    per_game = rows.groupBy("season_key", "player", "game_id").agg(
        F.collect_set("team_id").alias("t"), F.countDistinct("side").alias("sides"))
    out = per_game.groupBy("season_key", "player").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("t")))).alias("teams"),
        F.sum((F.col("sides") >= 2).cast("long")).alias("same_game"))
    return out.where(F.size("teams") >= 2)


def foul_outs(plays_full: DataFrame) -> DataFrame:
    """Players whose play carried the fifth-foul marker, with fouls so far and time left."""
    from courtbook.operators.stats import with_measures
    sheet = with_measures(plays_full)
    w = (Window.partitionBy("game_id", "team_id", "player").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sheet = sheet.withColumn("_fouls", F.sum("fouls").over(w))
    first = (sheet.where(F.col("fouled_out"))
                  .groupBy("game_id", "team_id", "player")
                  .agg(F.min(F.struct("seq", "period", "period_no", "clock_s", "_fouls")).alias("f")))
    remaining = F.when(F.col("f.period_no") <= 4, (4 - F.col("f.period_no")) * 600).otherwise(0)
    return first.select("game_id", "team_id", "player", F.col("f.seq").alias("seq"),
                        F.col("f.period").alias("period"), F.col("f.clock_s").alias("clock_s"),
                        F.col("f._fouls").cast("long").alias("fouls"),
                        (F.col("f.clock_s") + remaining).cast("long").alias("seconds_left_in_game"))


def substitution_audit(plays: DataFrame) -> DataFrame:
    """Players whose substitutions in a period do not alternate IN and OUT."""
    subs = plays.where(F.col("sub").isNotNull())
    key = ["game_id", "period", "team_id", "player"]
    w = Window.partitionBy(*key).orderBy("seq")
    subs = subs.withColumn("_prev", F.lag("sub").over(w)).withColumn("_rn", F.row_number().over(w))
    agg = subs.groupBy(*key).agg(
        F.sum((F.col("sub") == "IN").cast("long")).alias("ins"),
        F.sum((F.col("sub") == "OUT").cast("long")).alias("outs"),
        F.max((F.col("_prev") == F.col("sub")).cast("int")).alias("_repeat"),
        F.max(((F.col("_rn") == 1) & (F.col("sub") == "OUT")).cast("int")).alias("_out_first"))
    problem = (F.when((F.col("outs") > 0) & (F.col("ins") == 0), F.lit("no_in"))
                .when((F.col("ins") > 0) & (F.col("outs") == 0), F.lit("no_out"))
                .when(F.col("_repeat") == 1, F.lit("repeat"))
                .when(F.col("_out_first") == 1, F.lit("out_first")))
    return (agg.withColumn("problem", problem).where(F.col("problem").isNotNull())
               .select(*key, "ins", "outs", "problem"))


def clock_order_audit(plays: DataFrame) -> DataFrame:
    """Plays whose clock is larger than the previous timed play's in the same period."""
    timed = plays.where(F.col("clock_s").isNotNull())
    w = Window.partitionBy("game_id", "period").orderBy("seq")
    timed = timed.withColumn("prev_seq", F.lag("seq").over(w)).withColumn("prev_clock_s", F.lag("clock_s").over(w))
    return (timed.where(F.col("clock_s") > F.col("prev_clock_s"))
                 .select("game_id", "seq", "period", "clock_s", "prev_seq", "prev_clock_s"))


def coverage_report(schedule: DataFrame, game_pages: DataFrame, play_feed: DataFrame) -> DataFrame:
    """Which sources exist for every game and whether it can be reported."""
    snaps = latest_page_snapshots(game_pages).where(F.col("page_id").isNotNull())
    pages = snaps.groupBy("game_id").agg(
        F.max((F.col("tab") == "box").cast("int")).alias("_box"),
        F.sum(F.col("tab").isin(*PERIOD_TABS).cast("int")).alias("_tabs"))
    ot_tab = game_pages.where(F.col("tab") == "OT").select("game_id").distinct().withColumn("_ot_tab", F.lit(True))
    feed = (play_feed.where(F.col("period").isNotNull())
                     .groupBy("game_id", "period", "event_no").agg(F.lit(1).alias("one"))
                     .groupBy("game_id").agg(F.count(F.lit(1)).alias("feed_events"),
                                             F.max((F.col("period") == "OT").cast("int")).alias("_ot_ev")))
    ids = (schedule.select("game_id").unionByName(game_pages.select("game_id"))
                   .unionByName(play_feed.select("game_id")).distinct())
    out = (ids.join(schedule.select("game_id", "status", "has_ot"), "game_id", "left")
              .join(pages, "game_id", "left").join(ot_tab, "game_id", "left").join(feed, "game_id", "left"))
    has_ot_source = F.coalesce(F.col("_ot_tab"), F.lit(False)) | (F.coalesce(F.col("_ot_ev"), F.lit(0)) == 1)
    period_tabs = F.coalesce(F.col("_tabs"), F.lit(0)).cast("int")
    feed_events = F.coalesce(F.col("feed_events"), F.lit(0)).cast("long")
    return out.select(
        "game_id", "status",
        (F.coalesce(F.col("_box"), F.lit(0)) == 1).alias("has_box"),
        period_tabs.alias("period_tabs"),
        feed_events.alias("feed_events"),
        (F.col("has_ot").isNotNull() & (F.col("has_ot") != has_ot_source)).alias("ot_flag_mismatch"),
        ((F.coalesce(F.col("status"), F.lit("")) == "final") & ~((feed_events > 0) | (period_tabs >= 4)))
        .alias("missing"))
