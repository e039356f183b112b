"""Shared derived tables of one job run (schedule, play log), built lazily once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtbook.operators import plays as P
from courtbook.operators.reports import player_report
from courtbook.operators.schedule import schedule_current
from courtbook.sources.tables import Tables


class JobContext:
    """Tables of one data folder and the frames most jobs derive from them."""

    def __init__(self, spark: SparkSession, folder: str, store_plays: bool = False):
        """``store_plays``: write the play log once to the work folder and read it back, for jobs
        that consume it in several branches (its text normalisation is not deterministic in
        Spark's eyes, so identical branches would otherwise each rebuild it)."""
        self.spark = spark
        self.folder = folder
        self.store_plays = store_plays
        self.t = Tables(spark, folder)

    @cached_property
    def schedule(self) -> DataFrame:
        return schedule_current(self.t.games)

    @cached_property
    def plays_full(self) -> DataFrame:
        return P.play_log_full(self.t.play_feed, self.t.game_pages, self.schedule)

    @cached_property
    def plays(self) -> DataFrame:
        plays = self.plays_full.select(*P.PLAY_LOG_COLUMNS)
        if self.store_plays:
            from courtbook.session import materialize
            plays = materialize(plays, "plays")
        return plays

    @cached_property
    def feed_plays(self) -> DataFrame:
        return P.feed_play_log(self.t.play_feed, self.schedule)

    @cached_property
    def parsed_box_pages(self) -> DataFrame:
        """Chosen box pages parsed once and stored, so later branches reuse them."""
        from courtbook.sources.pages import parsed_box_pages
        from courtbook.session import materialize
        return materialize(parsed_box_pages(self.t.game_pages), "box-pages")

    @cached_property
    def player_totals(self) -> DataFrame:
        """Player-report TOTAL rows (unordered)."""
        return player_report(self.plays, ordered=False).where(F.col("period") == "TOTAL")
