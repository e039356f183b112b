"""Round trips through stored pages: render known rows as HTML, extract them back.

All names, teams and page content below are made up for the test.
"""

import datetime as dt
from html import escape

from pyspark.sql import functions as F

from courtbook.operators import plays as P
from courtbook.operators import season as SE
from courtbook.operators.schedule import schedule_current
from courtbook.sources import page_xml as X
from courtbook.sources import pages as PG


def page(date="2024.03.28 (목)", home="Home Team", away="Away Team", cells=(), box=None, truncate=0):
    def li(x):
        return f"<li>{escape(x)}</li>"
    tds = "".join("<td><ul>" + "".join(li(x) for x in cell) + "</ul></td>" for cell in cells)
    boxes = ""
    for side in ("home", "away"):
        names, stats = (box or {}).get(side, ("", ""))
        boxes += (f'<div class="box"><div><h5>{side}</h5></div><div><div>{names}</div>'
                  f"<div>{stats}</div></div></div>")
    html = ('<!DOCTYPE html><html><body><div id="container"><div>'
            f'<ul class="gnb"><li>x</li><li><ul><li>M</li><li><span>{date}</span></li></ul></li></ul>'
            '<ul class="tabs"><li>a</li></ul><div class="ad"></div><div class="crumbs"></div>'
            '<div class="score"><div><div class="flag"></div><div class="board">'
            f'<div class="home"><div><h6> {home} </h6></div></div><div class="vs"><div>VS</div></div>'
            f'<div class="away"><div><h6>{away}</h6></div></div></div></div></div>'
            f'<div class="pbp"><div class="sel"></div><div><div><table><tbody>{tds}</tbody></table></div></div></div>'
            f"{boxes}</div></div></body></html>")
    return html[:len(html) - truncate] if truncate else html


NAMES = ('<table><thead><tr><th colspan="2" rowspan="2">No</th><th rowspan="2">Name</th></tr><tr></tr></thead>'
         "<tbody><tr><td>*</td><td>7</td><td>Kim</td></tr><tr><td></td><td>11</td><td>Lee &amp; Co</td></tr>"
         '<tr><td colspan="3">합계</td></tr></tbody></table>')
STATS = ('<table><thead><tr><th rowspan="2">MIN</th><th rowspan="2">PTS</th><th colspan="2">2PT</th>'
         '<th colspan="2">3PT</th></tr><tr><th>M</th><th>A</th><th>M</th><th>A</th></tr></thead>'
         "<tbody><tr><td>12:05</td><td>9</td><td>3</td><td>5</td><td>1</td><td>2</td></tr>"
         "<tr><td>200:00</td><td>x</td><td>3</td><td>5</td><td>1</td><td>2</td></tr></tbody></table>")


def _extracted(spark, html, schema, **parts):
    parsed = spark.createDataFrame([(html,)], "html string").select(X.page_tree(F.col("html"), schema).alias("page"))
    return parsed.select(*[column(F.col("page")).alias(name) for name, column in parts.items()]).first().asDict(recursive=True)


def _heads(spark, html):
    return _extracted(spark, html, X.BOX_SCHEMA, home=lambda p: X.team_text(p, "home"), away=lambda p: X.team_text(p, "away"),
                      date=X.date_text)


def test_header_paths_and_date(spark):
    assert _heads(spark, page()) == {"home": " Home Team ", "away": "Away Team", "date": "2024.03.28 (목)"}


def test_missing_elements_give_none(spark):
    assert _heads(spark, "<html><body><p>error</p></body></html>") == {"home": None, "away": None, "date": None}
    out = _extracted(spark, page(), X.BOX_SCHEMA, names=lambda p: X.box_table(p, "home", "names"))
    assert out == {"names": None}


def test_box_headers_flatten(spark):
    out = _extracted(spark, page(box={"home": (NAMES, STATS)}), X.BOX_SCHEMA, n=lambda p: X.box_table(p, "home", "names"),
                     s=lambda p: X.box_table(p, "home", "stats"))
    assert out["n"]["headers"] == ["No", "No No.1", "Name"]
    assert out["n"]["rows"] == [["*", "7", "Kim"], ["", "11", "Lee & Co"], ["합계", "합계", "합계"]]
    assert out["s"]["headers"] == ["MIN", "PTS", "2PT M", "2PT A", "3PT M", "3PT A"]


def test_a_page_that_was_cut_off_gives_what_it_holds(spark):
    whole = page(cells=[("Kim 스틸", "01:00", ""), ("", "02:00", "Park 블록")])
    cut = whole[:whole.index("Park")]
    out = _extracted(spark, cut, X.PLAYS_SCHEMA, cells=X.play_cells, date=X.date_text)
    assert out == {"cells": [["Kim 스틸", "01:00", ""], ["", "02:00", ""]], "date": "2024.03.28 (목)"}
    in_tag = _extracted(spark, cut + "Park 블록</l", X.PLAYS_SCHEMA, cells=X.play_cells)
    assert in_tag["cells"][1] == ["", "02:00", "Park 블록"]


def _pages_frame(spark, rows):
    return spark.createDataFrame(rows, "page_id long, game_id string, tab string, fetched_at timestamp, "
                                       "http_status int, html string")


def test_page_play_log_round_trip(spark):
    t0 = dt.datetime(2024, 3, 28, 12)
    # Plays in game order; the page lists them newest first.
    plays = [("Kim 교체(IN)", "10:00", ""), ("", "09:40", "Park 3점슛성공"), ("Kim &amp; 2점슛성공", "09:10", ""),
             ("작전시간", "08:00", "")]
    cells = [(h, c, a) for h, c, a in reversed(plays)]
    cells.insert(1, ("only", "two"))  # a malformed cell between the two newest plays
    rows = [(1, "G", "1Q", t0, 200, page(cells=cells)),
            (2, "G", "1Q", t0 - dt.timedelta(hours=1), 200, page(cells=cells[:1])),  # older snapshot
            (3, "G", "1Q", t0 + dt.timedelta(hours=1), 500, None),                   # newer failed fetch
            (4, "G", "box", t0, 200, page())]
    pages = _pages_frame(spark, rows)
    empty_feed = spark.createDataFrame([], "msg_id long, game_id string, period string, event_no int, "
                                           "home_text string, clock string, away_text string, received_at timestamp")
    games = spark.createDataFrame([("G", "S", 1, t0, 1, 2, "v", "final", False, t0)],
                                  "game_id string, season_key string, game_no long, scheduled_at timestamp, "
                                  "home_team_id long, away_team_id long, venue string, status string, "
                                  "has_ot boolean, updated_at timestamp")
    log = P.page_play_log(pages, schedule_current(games), empty_feed).orderBy("seq").collect()
    assert [(r.seq, r.event_no, r.side, r.team_id, r.player, r.action, r.note, r.parse_error) for r in log] == [
        (1, 1, "home", 1, "Kim", "교체", None, None),
        (2, 2, "away", 2, "Park", "3점슛성공", None, None),
        (3, 3, "home", 1, "Kim &amp;", "2점슛성공", None, None),
        (4, 4, None, None, None, None, None, "cell"),
        (5, 5, "home", 1, None, None, "작전시간", None),
    ]
    assert {r.game_date for r in log} == {dt.date(2024, 3, 28)}
    snaps = {r.tab: (r.page_id, r.snapshots, r.error_fetches) for r in PG.latest_page_snapshots(pages).collect()}
    assert snaps == {"1Q": (1, 3, 1), "box": (4, 1, 0)}


def test_season_rows_pair_names_and_stats(spark):
    t0 = dt.datetime(2024, 3, 28, 12)
    short_stats = STATS.replace("<tr><td>200:00</td><td>x</td><td>3</td><td>5</td><td>1</td><td>2</td></tr>", "")
    pages = _pages_frame(spark, [(1, "G", "box", t0, 200, page(box={"home": (NAMES, short_stats),
                                                                    "away": (NAMES, STATS)}))])
    parsed = PG.parsed_box_pages(pages)
    rows = SE.season_box_rows(parsed).orderBy("side", "row_no").collect()
    home = [r for r in rows if r.side == "home"]
    assert [(r.starting, r.no, r.name) for r in home] == [("*", "7", "Kim"), ("", "11", "Lee & Co")]
    assert home[0].stats["2PT M"] == "3" and home[1].stats is None
    assert all(r.team == "Home Team" for r in home)
    typed = SE.box_score_typed(SE.season_box_rows(parsed).withColumn("season_key", F.lit("S"))).collect()
    kim = [r for r in typed if r.name == "Kim" and r.team == "Home Team"][0]
    assert (kim.seconds, kim.pts, kim.fg2_made, kim.fg2_att, kim.fg3_made, kim.ft_made) == (725, 9, 3, 5, 1, None)


def test_truncated_page_is_flagged(spark):
    t0 = dt.datetime(2024, 3, 28, 12)
    pages = _pages_frame(spark, [(1, "G", "2Q", t0, 200, page(cells=[("a b", "01:00", "")], truncate=30)),
                                 (2, "G", "3Q", t0, 503, "Service unavailable")])
    got = {r.tab: (r.latest_status, r.truncated, r.has_good) for r in PG.page_fetch_errors(pages).collect()}
    assert got == {"2Q": (200, True, True), "3Q": (503, False, False)}


def test_reconciliation_rules(spark):
    from courtbook.operators.season import RECONCILED_STATS, box_score_reconciliation
    stats = [c for c, _ in RECONCILED_STATS]
    pub = [p for _, p in RECONCILED_STATS]
    # Made-up players: Kim matches except points, Lee only in the box, Park only in the commentary.
    report = spark.createDataFrame(
        [("G", 1, "Kim", *[10 if c == "points" else 1 for c in stats]), ("G", 1, "Park", *[0] * len(stats)),
         ("H", 1, "Solo", *[1] * len(stats))],
        "game_id string, team_id long, player string, " + ", ".join(f"{c} long" for c in stats))
    typed = spark.createDataFrame(
        [("G", "Team One", "Kim", *[12 if p == "pts" else 1 for p in pub]), ("G", "Team One", "Lee", *[0] * len(pub))],
        "game_id string, team string, name string, " + ", ".join(f"{p} int" for p in dict.fromkeys(pub)))
    teams = spark.createDataFrame([(1, "Team One")], "team_id long, team_name string")
    got = {(r.player, r.stat): (r.computed, r.published)
           for r in box_score_reconciliation(report, typed, teams).collect()}
    assert got[("Kim", "points")] == (10, 12)
    assert ("Kim", "assists") not in got
    assert ("Lee", "points") not in got  # 0 computed and 0 published agree
    assert got[("Park", "points")] == (0, None)
    assert not any(k[0] == "Solo" for k in got)  # game H has no published box


def test_scripts_and_loose_markup_do_not_shift_elements(spark):
    # Made-up additions: a script whose text looks like markup, an unclosed image, a bare ampersand.
    html = page(home="A & B").replace('<div class="ad"></div>', '<script>var s = "<div>fake</div><div>";</script>'
                                      '<div class="ad"><img src="x.png"><br>R&D</div>')
    assert _heads(spark, html)["home"] == " A & B "


def test_pages_are_parsed_in_several_tasks(spark, data_root):
    parsed = PG.page_play_cells(spark.read.parquet(f"{data_root}/sf0.1/game_pages.parquet"))
    assert parsed.select(F.spark_partition_id()).distinct().count() > 1
