"""A small invented game whose reports were worked out by hand.

Team A (home) and team B (away); every name and play here is made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtbook.operators import plays as P
from courtbook.operators import reports as R
from courtbook.operators.schedule import schedule_current

PLAYS = [  # (period, clock, side, text)
    ("1Q", "10:00", "A", "Kim 교체(IN)"), ("1Q", "10:00", "A", "Lee 교체(IN)"),
    ("1Q", "10:00", "B", "Park 교체(IN)"), ("1Q", "09:30", "A", "Kim 2점슛성공"),
    ("1Q", "09:00", "B", "Park 3점슛시도"), ("1Q", "08:58", "A", "Lee 수비리바운드"),
    ("1Q", "08:00", "B", "Park 3점슛성공"), ("1Q", "04:55", "B", "Park 파울자유투"),
    ("1Q", "04:55", "A", "Lee 교체(OUT)"), ("1Q", "04:55", "A", "John Doe 교체(IN)"),
    ("1Q", "04:55", "A", "Kim 자유투성공"), ("1Q", "04:55", "A", "Kim 자유투시도"),
    ("1Q", "03:00", "B", "작전시간"), ("1Q", "02:00", "A", "John Doe 덩크슛성공"),
    ("1Q", "01:00", "B", "Park 기타파울"), ("1Q", "00:00", "A", "Kim 교체(OUT)"),
    ("1Q", "00:00", "B", "Park 교체(OUT)"), ("2Q", "10:00", "A", "Kim 교체(IN)"),
    ("2Q", "10:00", "B", "Park 교체(IN)"), ("2Q", "07:00", "B", "Park 2점슛성공"),
    ("2Q", "06:00", "A", "Kim 2점슛시도"), ("2Q", "00:00", "A", "Kim 교체(OUT)"),
    ("2Q", "00:00", "B", "Park 교체(OUT)"), ("OT", "05:00", "A", "Kim 교체(IN)"),
    ("OT", "01:00", "A", "Kim 3점슛성공"), ("OT", "00:00", "A", "Kim 교체(OUT)"),
]
HOME, AWAY = 1, 2


@pytest.fixture(scope="module")
def golden(spark):
    base = dt.datetime(2024, 1, 1, 10, 0)
    rows, counters = [], {}
    for i, (period, clock, side, text) in enumerate(PLAYS):
        counters[period] = counters.get(period, 0) + 1
        home, away = (text, "") if side == "A" else ("", text)
        rows.append((1000 + i, "G1", period, counters[period], home, clock, away, base + dt.timedelta(seconds=i)))
    feed = spark.createDataFrame(rows, "msg_id long, game_id string, period string, event_no int, home_text string, "
                                       "clock string, away_text string, received_at timestamp")
    games = spark.createDataFrame(
        [("G1", "S1", 1, base, HOME, AWAY, "arena", "final", True, base)],
        "game_id string, season_key string, game_no long, scheduled_at timestamp, home_team_id long, "
        "away_team_id long, venue string, status string, has_ot boolean, updated_at timestamp")
    return P.feed_play_log(feed, schedule_current(games)).cache()


def _team(t):
    return {HOME: "A", AWAY: "B"}[t]


def test_player_report(golden):
    got = {(r.period, _team(r.team_id), r.player):
           (r.seconds, r.time, r.points, r.fg_label, r.ft_label, r.rebounds, r.fouls, r.plus_minus)
           for r in R.player_report(golden).collect()}
    expected = {
        ("1Q", "A", "Kim"): (600, "10:0", 3, "100.0% (1/1)", "50.0% (1/2)", 0, 0, 2),
        ("1Q", "A", "John Doe"): (None, None, 2, "100.0% (1/1)", "0.0% (0/0)", 0, 0, 3),
        ("1Q", "A", "Lee"): (305, "5:5", 0, "0.0% (0/0)", "0.0% (0/0)", 1, 0, -1),
        ("1Q", "B", "Park"): (600, "10:0", 3, "50.0% (1/2)", "0.0% (0/0)", 0, 1, -2),
        ("2Q", "A", "Kim"): (600, "10:0", 0, "0.0% (0/1)", "0.0% (0/0)", 0, 0, -2),
        ("2Q", "B", "Park"): (600, "10:0", 2, "100.0% (1/1)", "0.0% (0/0)", 0, 0, 2),
        ("OT", "A", "Kim"): (300, "5:0", 3, "100.0% (1/1)", "0.0% (0/0)", 0, 0, 3),
        ("TOTAL", "A", "Kim"): (1500, "25:0", 6, "66.7% (2/3)", "50.0% (1/2)", 0, 0, 3),
        ("TOTAL", "A", "John Doe"): (None, None, 2, "100.0% (1/1)", "0.0% (0/0)", 0, 0, 4),
        ("TOTAL", "A", "Lee"): (305, "5:5", 0, "0.0% (0/0)", "0.0% (0/0)", 1, 0, -1),
        ("TOTAL", "B", "Park"): (1200, "20:0", 5, "66.7% (2/3)", "0.0% (0/0)", 0, 1, 0),
    }
    assert got == expected


def test_player_report_order(golden):
    keys = [(r.period, _team(r.team_id), r.player) for r in R.player_report(golden).collect()]
    assert keys[:3] == [("1Q", "A", "Kim"), ("1Q", "A", "John Doe"), ("1Q", "A", "Lee")]
    assert keys[-1] == ("TOTAL", "B", "Park")


def test_team_report(golden):
    got = [(r.period, _team(r.team_id), r.points, r.fg_label) for r in R.team_report(golden).collect()]
    assert got == [("1Q", "A", 5, "100.0% (2/2)"), ("1Q", "B", 3, "50.0% (1/2)"),
                   ("2Q", "A", 0, "0.0% (0/1)"), ("2Q", "B", 2, "100.0% (1/1)"),
                   ("OT", "A", 3, "100.0% (1/1)"),
                   ("TOTAL", "A", 8, "75.0% (3/4)"), ("TOTAL", "B", 5, "66.7% (2/3)")]


@pytest.mark.parametrize("args,expected", [
    ((), (3, "50.0% (1/2)")),
    (("1Q", "10:00", "OT", "00:00"), (6, "66.7% (2/3)")),
    (("1Q", "04:55", "1Q", "04:55"), (1, "0.0% (0/0)")),
    (("1Q", "05:00", "2Q", "06:00"), (1, "0.0% (0/1)")),
])
def test_range_totals(golden, args, expected):
    rows = R.player_range_totals(golden, "Kim", *args).collect()
    assert [(r.points, r.fg_label) for r in rows] == [expected]


def test_range_errors_and_empty(golden):
    with pytest.raises(ValueError):
        R.player_range_totals(golden, "Kim", "2Q", "10:00", "1Q", "00:00")
    assert R.player_range_totals(golden, "Nobody").count() == 0


def test_parse_edges(spark):
    # Made-up commentary texts exercising the parser's edge cases.
    texts = ["Kim 파울 5반칙", "Kim 5반칙 파울", "Kim 5반칙", "Kim 교체", "  Kim  Lee   스틸 ", "5반칙"]
    rows = [(i, "G", "1Q", i + 1, t, "09:00", "", dt.datetime(2024, 1, 1)) for i, t in enumerate(texts)]
    rows.append((99, "G", "1Q", 99, "", "9:00", "Park 블록", dt.datetime(2024, 1, 1)))
    rows.append((98, "G", "1Q", 98, None, "09:00", None, dt.datetime(2024, 1, 1)))
    feed = spark.createDataFrame(rows, "msg_id long, game_id string, period string, event_no int, "
                                       "home_text string, clock string, away_text string, received_at timestamp")
    games = spark.createDataFrame([], "game_id string, season_key string, game_no long, scheduled_at timestamp, "
                                      "home_team_id long, away_team_id long, venue string, status string, "
                                      "has_ot boolean, updated_at timestamp")
    out = {r.event_no: r for r in P.feed_play_log(feed, schedule_current(games)).collect()}
    assert (out[1].player, out[1].action) == ("Kim", "파울")
    assert (out[2].player, out[2].action) == ("Kim", "파울")
    assert (out[3].player, out[3].note) == (None, "Kim 5반칙")
    assert out[4].parse_error == "sub"
    assert (out[5].player, out[5].action) == ("Kim Lee", "스틸")
    assert out[6].note == "5반칙"
    assert (out[99].side, out[99].clock_s, out[99].parse_error) == ("away", None, "clock")
    assert 98 not in out
    assert all(r.team_id is None for r in out.values())


def test_dunk_option_and_overtime_switch(golden):
    from courtbook.operators.stats import with_measures
    made = with_measures(golden, dunk_is_field_goal=False).agg({"fg2_made": "sum"}).first()[0]
    assert made == 2  # two 2점슛성공 plays; the dunk counts only as a dunk
    no_ot = R.team_report(golden.where("period <> 'OT'"))
    assert [r.points for r in no_ot.collect() if r.period == "TOTAL"] == [5, 5]


def test_strict_mode_raises(spark, golden):
    from courtbook.operators.plays import strict_checked
    bad = golden.limit(1).withColumn("parse_error", F.lit("clock"))
    with pytest.raises(Exception):
        strict_checked(bad).collect()
    assert strict_checked(golden).count() == golden.count()


def test_game_manifest(spark):
    from courtbook.operators.schedule import game_manifest
    seasons = spark.createDataFrame([("S1", 3)], "season_key string, planned_games int")
    sched = spark.createDataFrame([("S1G2", "final")], "game_id string, status string")
    pages = spark.createDataFrame([("S1G3",)], "game_id string")
    feed = spark.createDataFrame([("S1G2",), ("S1G2",)], "game_id string")
    got = sorted((r.game_id, r.in_schedule, r.has_pages, r.has_feed)
                 for r in game_manifest(seasons, sched, pages, feed).collect())
    assert got == [("S1G1", False, False, False), ("S1G2", True, False, True), ("S1G3", False, True, False)]
