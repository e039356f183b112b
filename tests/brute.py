"""Straightforward row-by-row replays of a play log, used as test oracles.

Each function takes a list of play dicts (the play-log columns) and returns
plain Python rows; they are slow and obviously correct, unlike the window
formulations under test.
"""

from __future__ import annotations

from collections import defaultdict

KNOWN_FG = {"2점슛성공": 2, "덩크슛성공": 2, "3점슛성공": 3}
SCOPE_ORDER = ["1Q", "2Q", "3Q", "4Q", "OT", "TOTAL"]


def points(play) -> int:
    a = play["action"]
    if a in KNOWN_FG:
        return KNOWN_FG[a]
    return 1 if a == "자유투성공" else 0


def countable(play) -> bool:
    return play["player"] is not None and play["parse_error"] is None and play["action"] != "기타파울"


def by_game(plays):
    games = defaultdict(list)
    for p in plays:
        games[p["game_id"]].append(p)
    for g in games.values():
        g.sort(key=lambda p: p["seq"])
    return games


def plus_minus(plays):
    out = {}
    for gid, rows in by_game(plays).items():
        rows = [p for p in rows if countable(p)]
        scopes = defaultdict(list)
        for p in rows:
            scopes[p["period"]].append(p)
            scopes["TOTAL"].append(p)
        for scope, srows in scopes.items():
            on = {}
            margin = defaultdict(int)
            for p in srows:
                key = (p["team_id"], p["player"])
                margin[key] += 0
                if p["sub"] == "IN":
                    on[key] = True
                elif p["sub"] == "OUT":
                    on[key] = False
                else:
                    pts = points(p)
                    for (team, player), flag in on.items():
                        if flag:
                            margin[(team, player)] += pts if team == p["team_id"] else -pts
            for (team, player), m in margin.items():
                out[(gid, scope, team, player)] = m
    return out


def lineups(plays):
    out = defaultdict(lambda: [0, 0, 0])
    for gid, rows in by_game(plays).items():
        on = {}
        for p in rows:
            if not countable(p):
                continue
            key = (p["team_id"], p["player"])
            if p["sub"] == "IN":
                on[key] = True
                continue
            if p["sub"] == "OUT":
                on[key] = False
                continue
            pts = points(p)
            teams = {t for (t, _), f in on.items()} | {p["team_id"]}
            for team in teams:
                unit = tuple(sorted(pl for (t, pl), f in on.items() if f and t == team))
                if len(unit) != 5:
                    continue
                acc = out[(gid, team, unit)]
                acc[0] += 1
                if team == p["team_id"]:
                    acc[1] += pts
                else:
                    acc[2] += pts
    return {k: tuple(v) for k, v in out.items()}


def score_timeline(plays):
    out = []
    for gid, rows in by_game(plays).items():
        home = away = 0
        for p in rows:
            if not countable(p):
                continue
            pts = points(p)
            if p["side"] == "home":
                home += pts
            elif p["side"] == "away":
                away += pts
            if pts > 0:
                out.append((gid, p["seq"], p["side"], pts, home, away, home - away))
    return out


def scoring_runs(timeline):
    best = {}
    cur = None
    for gid, seq, side, pts, *_ in timeline:
        if cur is None or cur[0] != gid or cur[1] != side:
            if cur is not None:
                _keep(best, cur)
            cur = [gid, side, 0, seq, seq]
        cur[2] += pts
        cur[4] = seq
    if cur is not None:
        _keep(best, cur)
    return {g: (s, p, a, b) for g, (s, p, a, b) in best.items()}


def _keep(best, run):
    gid, side, pts, start, end = run
    old = best.get(gid)
    if old is None or pts > old[1] or (pts == old[1] and start < old[2]):
        best[gid] = (side, pts, start, end)


def second_chances(plays):
    out = defaultdict(lambda: [0, 0])
    for gid, rows in by_game(plays).items():
        open_for = {}
        period = None
        for p in rows:
            if not countable(p):
                continue
            if p["period"] != period:
                period, open_for = p["period"], {}
            team = p["side"]
            other = "away" if team == "home" else "home"
            if open_for.get(team):
                out[(gid, period, p["team_id"])][1] += points(p)
            if p["sub"] is None:
                open_for[other] = False
            if p["action"] == "공격리바운드":
                open_for[team] = True
                out[(gid, period, p["team_id"])][0] += 1
    return {k: tuple(v) for k, v in out.items()}


def assist_pairs(plays):
    out = defaultdict(lambda: [0, 0])
    for gid, rows in by_game(plays).items():
        last = {}
        for p in rows:
            if not countable(p) or p["sub"] is not None:
                continue
            period = p["period"]
            if p["action"] == "어시스트":
                prior = last.get(period)
                ok = prior is not None and prior["action"] in KNOWN_FG and prior["team_id"] == p["team_id"]
                key = (gid, p["team_id"], p["player"], prior["player"] if ok else None)
                out[key][0] += 1
                out[key][1] += points(prior) if ok else 0
            else:
                last[period] = p
    return {k: tuple(v) for k, v in out.items()}


def stints(plays):
    out = set()
    for gid, rows in by_game(plays).items():
        state = {}
        for p in rows:
            if p["sub"] is None:
                continue
            key = (p["team_id"], p["player"], p["period"])
            if p["sub"] == "IN" and key not in state:
                state[key] = p
            elif p["sub"] == "OUT" and key in state:
                start = state.pop(key)
                out.add((gid, key[0], key[1], key[2], start["seq"], p["seq"], start["clock_s"], p["clock_s"]))
        for key, start in state.items():
            out.add((gid, key[0], key[1], key[2], start["seq"], None, start["clock_s"], None))
    return out
