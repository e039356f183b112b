"""Corrections, gaps, official figures, rotations and adjusted margins against plain Python versions."""

import statistics
from collections import defaultdict

import numpy as np
import pytest

from courtbook import vocabulary as V
from courtbook.operators import audits, lineups, ratings, season
from courtbook.operators import plays as P
from courtbook.operators.corrections import STATS, postgame_corrections
from courtbook.operators.reports import player_report
from courtbook.plans.context import JobContext
from courtbook.sources import pages as PG
from courtbook.sources.tables import PLAY_FEED_SCHEMA
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark, data_root):
    return JobContext(spark, f"{data_root}/{request.param}", store_plays=True)


@pytest.fixture(scope="module")
def plays(ctx):
    return [r.asDict() for r in ctx.plays.collect()]


@pytest.fixture(scope="module")
def seasons(ctx):
    return {r.game_id: r.season_key for r in ctx.schedule.collect()}


def test_adjusted_margins_solve_the_least_squares_problem(ctx, plays, seasons):
    rows, margins = defaultdict(list), defaultdict(list)
    for game, events in brute.by_game([p for p in plays if brute.countable(p) and p["game_id"] in seasons]).items():
        on = set()
        for play in events:
            who = (play["side"], play["team_id"], play["player"])
            if play["sub"]:
                (on.add if play["sub"] == "IN" else on.discard)(who)
                continue
            rows[seasons[game]].append({(team, player): 1 if side == "home" else -1 for side, team, player in on})
            margins[seasons[game]].append(brute.points(play) * (1 if play["side"] == "home" else -1))
    expected = {}
    for key, on_court in rows.items():
        players = sorted({who for on in on_court for who in on})
        column = {who: i for i, who in enumerate(players)}
        matrix = np.zeros((len(on_court) + len(players), len(players)))
        for i, on in enumerate(on_court):
            for who, sign in on.items():
                matrix[i, column[who]] = sign
        matrix[len(on_court):] = np.eye(len(players)) * ratings.PENALTY ** 0.5
        effect = np.linalg.lstsq(matrix, np.array(margins[key] + [0] * len(players), dtype=float), rcond=None)[0]
        expected |= {(key, *who): (100 * effect[i], int(np.abs(matrix[:len(on_court), i]).sum())) for who, i in column.items()}
    got = {(r.season_key, r.team_id, r.player): (r.rating, r.plays)
           for r in ratings.adjusted_plus_minus(lineups.on_court_stretches(ctx.plays), ctx.schedule).collect()}
    assert got.keys() == expected.keys()
    for key, (rating, n) in expected.items():
        assert got[key] == (pytest.approx(rating, abs=1e-6), n)


def test_corrections_equal_two_reports(ctx):
    feed = ctx.t.play_feed.join(ctx.schedule.select("game_id", "scheduled_at"), "game_id")
    lines = []
    for messages in (feed.where("received_at <= scheduled_at + interval 4 hours"), feed):
        report = player_report(P.feed_play_log(messages.drop("scheduled_at"), ctx.schedule), ordered=False).where("period = 'TOTAL'")
        lines.append({(r.game_id, r.team_id, r.player, stat): r[stat] for r in report.collect() for stat in STATS})
    at_close, final = lines
    expected = {(*key, at_close.get(key), final.get(key)) for key in at_close.keys() | final.keys() if at_close.get(key) != final.get(key)}
    got = [tuple(r) for r in postgame_corrections(ctx.t.play_feed, ctx.schedule).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


def _gaps(rows):
    placed, loose = defaultdict(set), defaultdict(set)
    for game, period, number in rows:
        if number >= 1:
            (loose[game] if period is None else placed[game, period]).add(number)
    for (game, period), numbers in placed.items():
        for low, high in zip([0, *sorted(numbers)], sorted(numbers)):
            if high - low > 1:
                yield game, period, low + 1, high - 1, high - low - 1, sum(low < n < high for n in loose[game])


def test_feed_gaps(ctx, spark):
    feed = ctx.t.play_feed.select("game_id", "period", "event_no")
    assert sorted(map(tuple, audits.feed_gaps(feed).collect())) == sorted(_gaps(map(tuple, feed.collect())))
    # Made-up numbers: one mistyped, some below 1, some that arrived without a period, twice or in two gaps.
    rows = [("G", "1Q", n) for n in (-3, 0, 2, 3, 3, 7, 2_000_000_000)] + [("G", "2Q", 6)] + [("G", None, n) for n in (1, 3, 5, 5, 9, 0)] + [("H", None, 4)]
    made_up = spark.createDataFrame(rows, "game_id string, period string, event_no int")
    assert sorted(map(tuple, audits.feed_gaps(made_up).collect())) == sorted(_gaps(rows))


def _number(text):
    return int(text) if text is not None and text.lstrip("+-").isdigit() else None


def test_published_totals_and_official_lines(ctx):
    boxes = PG.parsed_box_pages(ctx.t.game_pages)
    tables = defaultdict(list)
    for r in sorted(PG.page_box_tables(boxes).collect(), key=lambda r: r.row_no):
        tables[r.game_id, r.side, r.part].append((r.headers, r.cells))
    expected = set()
    for game, side in {key[:2] for key in tables}:
        names, stats = tables[game, side, "names"], tables[game, side, "stats"]
        checks = [("rows", len(names), len(stats))]
        for i, header in enumerate(stats[0][0] if stats else []):
            if header in dict((h, c) for c, h in season.STAT_INT_COLUMNS):
                cells = [_number(row[i]) if i < len(row) else None for _, row in stats]
                checks.append((header, sum(n or 0 for n in cells[:-1]), cells[-1]))
        expected |= {(game, side, *check) for check in checks if check[1] != check[2]}
    got = [tuple(r) for r in season.published_totals_check(boxes).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected

    wrong = {key[:2] for key in expected}
    teams = {r.game_id: {"home": r.home_team_id, "away": r.away_team_id} for r in ctx.schedule.collect()}
    totals = {(r.game_id, r.team_id, r.player): r for r in ctx.player_totals.collect() if r.game_id in teams}
    published = {}
    for r in sorted(season.box_score_typed(season.season_box_rows(boxes), "side", "row_no").collect(), key=lambda r: r.row_no):
        if r.game_id in teams and (r.game_id, r.side) not in wrong:
            published.setdefault((r.game_id, teams[r.game_id][r.side], " ".join(r.name.split())), r)
    lines = {}
    for key in published.keys() | totals.keys():
        p, c = published.get(key), totals.get(key)
        values = [p[name] for _, name in season.LINE_COLUMNS] if p else [c[name] for name, _ in season.LINE_COLUMNS]
        lines[key] = ("published" if p else "commentary", p.starting if p else None, *values, c.plus_minus if c else None)
    got = {tuple(r[:3]): tuple(r[3:]) for r in season.official_player_lines(boxes, ctx.player_totals, ctx.schedule).collect()}
    assert got == lines and {line[0] for line in lines.values()} == {"published", "commentary"}


def test_substitution_patterns(ctx, seasons):
    stints = [r for r in lineups.on_court_stints(ctx.plays).collect() if r.game_id in seasons]
    numbered, games = defaultdict(list), defaultdict(set)
    for r in sorted(stints, key=lambda r: r.start_seq):
        numbered[r.game_id, r.team_id, r.player, r.period].append(r)
        games[seasons[r.game_id], r.team_id, r.period].add(r.game_id)
    minutes = defaultdict(list)
    for (game, team, player, period), rows in numbered.items():
        elapsed = lambda c: None if c is None else ((2700 if period == "OT" else 600 * (V.PERIODS.index(period) + 1)) - c) / 60
        for number, r in enumerate(rows, start=1):
            minutes[seasons[game], team, player, period, number].append((elapsed(r.start_clock_s), elapsed(0 if r.end_seq is None else r.end_clock_s)))
    median = lambda values: statistics.median(kept) if (kept := [v for v in values if v is not None]) else None
    expected = {key: (len(rows), len(rows) / len(games[key[0], key[1], key[3]]), median(a for a, _ in rows), median(b for _, b in rows))
                for key, rows in minutes.items()}
    got = {tuple(r[:5]): tuple(r[5:]) for r in lineups.substitution_patterns(lineups.on_court_stints(ctx.plays), ctx.schedule).collect()}
    assert got.keys() == expected.keys()
    assert all(got[key] == pytest.approx(value) for key, value in expected.items())


def test_empty_feed_has_no_gaps_or_corrections(ctx, spark):
    nothing = spark.createDataFrame([], PLAY_FEED_SCHEMA)
    assert audits.feed_gaps(nothing).isEmpty() and postgame_corrections(nothing, ctx.schedule).isEmpty()
