"""Window-based operators against row-by-row replays of the same play log."""

import os

import pytest

from courtbook.plans.context import JobContext
from courtbook.operators import lineups as LU
from courtbook.operators import reports as R
from courtbook.operators import timeline as TL
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark, data_root):
    c = JobContext(spark, os.path.join(data_root, request.param))
    c.__dict__["plays"] = c.plays.cache()
    return c


@pytest.fixture(scope="module")
def plays(ctx):
    return [r.asDict() for r in ctx.plays.collect()]


def test_plus_minus_matches_replay(ctx, plays):
    got = {(r.game_id, r.period, r.team_id, r.player): r.plus_minus for r in R.plus_minus(ctx.plays).collect()}
    assert got == brute.plus_minus(plays)


def test_lineups_match_replay(ctx, plays):
    got = {(r.game_id, r.team_id, tuple(r.lineup)): (r.plays, r.points_for, r.points_against)
           for r in LU.lineup_plus_minus(ctx.plays).collect()}
    assert got == brute.lineups(plays)


def test_score_timeline_and_runs(ctx, plays):
    timeline = TL.score_timeline(ctx.plays)
    got = sorted((r.game_id, r.seq, r.side, r.points, r.home_score, r.away_score, r.lead)
                 for r in timeline.collect())
    expected = brute.score_timeline(plays)
    assert got == sorted(expected)
    runs = {r.game_id: (r.side, r.points, r.start_seq, r.end_seq) for r in TL.scoring_runs(timeline).collect()}
    assert runs == brute.scoring_runs(sorted(expected))


def test_second_chance_points(ctx, plays):
    got = {(r.game_id, r.period, r.team_id): (r.chances, r.second_chance_points)
           for r in TL.second_chance_points(ctx.plays).collect()}
    expected = {k: v for k, v in brute.second_chances(plays).items() if v[0] > 0}
    assert got == expected


def test_assist_pairs(ctx, plays):
    got = {}
    for r in LU.assist_pairs(ctx.plays, ctx.schedule).collect():
        got.setdefault(r.team_id, 0)
    rows = LU.assist_pairs(ctx.plays, ctx.schedule).groupBy("team_id", "passer", "scorer").sum("assists", "points")
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in rows.collect()}
    expected = {}
    for (gid, team, passer, scorer), (n, pts) in brute.assist_pairs(plays).items():
        acc = expected.setdefault((team, passer, scorer), [0, 0])
        acc[0] += n
        acc[1] += pts
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_on_court_stints(ctx, plays):
    got = {tuple(r) for r in LU.on_court_stints(ctx.plays).collect()}
    assert got == brute.stints(plays)


def test_team_efficiency(ctx, plays):
    from courtbook.operators.efficiency import team_efficiency
    got = {(r.game_id, r.side): (r.points, r.possessions) for r in team_efficiency(ctx.plays).collect()}
    acc = {}
    for p in plays:
        if not brute.countable(p) or p["side"] is None:
            continue
        a = acc.setdefault((p["game_id"], p["side"]), [0, 0, 0, 0, 0])
        a[0] += brute.points(p)
        a[1] += p["action"] in ("2점슛성공", "덩크슛성공", "2점슛시도", "3점슛성공", "3점슛시도")
        a[2] += p["action"] in ("자유투성공", "자유투시도")
        a[3] += p["action"] == "공격리바운드"
        a[4] += p["action"] == "턴오버"
    expected = {k: (v[0], round(v[1] + 0.44 * v[2] - v[3] + v[4], 2)) for k, v in acc.items()}
    assert got == expected


def test_player_on_off_identities(ctx):
    from courtbook.operators.lineups import player_on_off
    totals = R.player_report(ctx.plays, ordered=False).where("period = 'TOTAL'")
    pm = {(r.game_id, r.team_id, r.player): r.plus_minus for r in totals.collect()}
    rows = player_on_off(totals).collect()
    sheet = [p for p in brute.by_game([r.asDict() for r in ctx.plays.collect()]).items()]
    margin = {}
    for gid, ps in sheet:
        pts = {}
        for p in ps:
            if brute.countable(p):
                pts[p["team_id"]] = pts.get(p["team_id"], 0) + brute.points(p)
        for t in pts:
            margin[(gid, t)] = 2 * pts[t] - sum(pts.values())
    for r in rows:
        assert r.on_margin == pm[(r.game_id, r.team_id, r.player)]
        assert r.on_margin + r.off_margin == margin[(r.game_id, r.team_id)]


def test_player_game_log_running_averages(ctx):
    totals = R.player_report(ctx.plays, ordered=False).where("period = 'TOTAL'")
    log = R.player_game_log(totals, ctx.schedule).collect()
    sched = {r.game_id: (r.scheduled_at, r.season_key) for r in ctx.schedule.collect()}
    series = {}
    for r in totals.collect():
        if r.game_id in sched:
            series.setdefault((sched[r.game_id][1], r.team_id, r.player), []).append(
                (sched[r.game_id][0], r.game_id, r.points))
    expected = {}
    for key, games in series.items():
        running = 0
        for n, (_, gid, pts) in enumerate(sorted(games), start=1):
            running += pts
            expected[key + (gid,)] = (n, round(running / n, 3), running)
    got = {(r.season_key, r.team_id, r.player, r.game_id): (r.game_number, r.avg_points, r.season_points)
           for r in log}
    assert got == expected


def test_clutch_totals(ctx, plays):
    sched = {r.game_id: r.season_key for r in ctx.schedule.collect()}
    expected = {}
    for p in plays:
        if not brute.countable(p):
            continue
        if not ((p["period"] == "4Q" and p["clock_s"] is not None and p["clock_s"] <= 300) or p["period"] == "OT"):
            continue
        acc = expected.setdefault((sched.get(p["game_id"]), p["team_id"], p["player"]), [0, set()])
        acc[0] += brute.points(p)
        acc[1].add(p["game_id"])
    got = {(r.season_key, r.team_id, r.player): (r.points, r.games)
           for r in R.clutch_player_totals(ctx.plays, ctx.schedule).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in expected.items()}


def test_season_totals_and_top_scorers(ctx):
    totals = R.player_report(ctx.plays, ordered=False).where("period = 'TOTAL'")
    sched = {r.game_id: r.season_key for r in ctx.schedule.collect()}
    expected = {}
    for r in totals.collect():
        if r.game_id not in sched:
            continue
        acc = expected.setdefault((sched[r.game_id], r.team_id, r.player), [0, 0, 0])
        acc[0] += 1
        acc[1] += r.points
        acc[2] += r.plus_minus
    season = R.season_player_totals(totals, ctx.schedule)
    got = {(r.season_key, r.team_id, r.player): [r.games, r.points, r.plus_minus] for r in season.collect()}
    assert got == expected
    top = R.top_scorers(season).collect()
    for r in top:
        more = sum(1 for k, v in expected.items() if k[0] == r.season_key and v[1] > r.points)
        assert r.rank == more + 1 <= 10
    kept = {(r.season_key, r.team_id, r.player) for r in top}
    for k, v in expected.items():
        more = sum(1 for k2, v2 in expected.items() if k2[0] == k[0] and v2[1] > v[1])
        assert (k in kept) == (more + 1 <= 10)
