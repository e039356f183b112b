"""Command line: build the stored tables of one data folder.

    python -m courtbook.cli build --data DATA_DIR --out OUT_DIR [--master local[8]]

Writes, under OUT_DIR:

* ``plays/``          play log (feed and pages), partitioned by game_date
* ``quarantine/``     feed rows that could not be placed (null period)
* ``team_report/``    team box scores, partitioned by game_date
* ``player_report/``  player box scores, partitioned by game_date
* ``sheets/``         the wide play-log sheets as CSV, one folder per game_date
* ``season_table/``   published box scores of complete seasons, one folder per season

Rerunning replaces only the games (and seasons) it rewrites.
"""

from __future__ import annotations

import argparse

from courtbook.operators import export as EX
from courtbook.operators import plays as P
from courtbook.operators import reports as R
from courtbook.operators import season as SE
from courtbook.plans.context import JobContext
from courtbook.session import build_session, materialize
from courtbook.sources import sinks


def build(spark, data: str, out: str) -> None:
    ctx = JobContext(spark, data)
    plays = materialize(ctx.plays, "plays")
    sinks.write_plays(spark, plays, f"{out}/plays")
    quarantine = P.feed_quarantine(ctx.t.play_feed)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    sinks.write_report(spark, R.team_report(plays, ordered=False, keep_date=True), f"{out}/team_report")
    sinks.write_report(spark, R.player_report(plays, ordered=False, keep_date=True), f"{out}/player_report")
    sinks.write_wide_sheets(spark, EX.wide_play_log(plays, ctx.t.teams), f"{out}/sheets")
    table = SE.season_box_table(ctx.parsed_box_pages, ctx.schedule)
    gate = SE.season_completeness_gate(table, ctx.t.seasons)
    incomplete = sinks.write_season_table(spark, table, gate, f"{out}/season_table")
    for row in incomplete.orderBy("season_key").collect():
        print(f"season {row.season_key} not written: {row.player_rows} of {row.expected} player rows")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtbook")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build the stored tables of a data folder")
    b.add_argument("--data", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "build":
        build(spark, args.data, args.out)
    spark.stop()


if __name__ == "__main__":
    main()
