"""Season tables of published box scores read from stored box-score pages.

A chosen box page is parsed once into one row holding its header texts and
its four tables; headers, tables and season labels all derive from that row.
Names row k is paired with stats row k inside the page row (``arrays_zip``),
so no join is needed to line the two tables up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtbook import vocabulary as V
from courtbook.functions.text import clean_text
from courtbook.sources import pages as PG

STAT_INT_COLUMNS = [
    ("pts", "PTS"), ("fg2_made", "2PT M"), ("fg2_att", "2PT A"), ("fg3_made", "3PT M"), ("fg3_att", "3PT A"),
    ("fg_made", "FG M"), ("fg_att", "FG A"), ("ft_made", "FT M"), ("ft_att", "FT A"), ("off_reb", "REB OR"),
    ("def_reb", "REB DR"), ("reb", "REB TOT"), ("ast", "AST"), ("stl", "STL"), ("blk", "BLK"), ("dunks", "DK"),
    ("tov", "TO"), ("fouls", "PF"), ("good_def", "GD"),
]


def season_labels(headers: DataFrame, schedule: DataFrame) -> DataFrame:
    """Label every season by the calendar years of its games' page dates, e.g. ``2023-2024``."""
    dated = headers.where(F.col("game_date").isNotNull()).select("game_id", "game_date")
    dated = dated.join(schedule.select("game_id", "season_key"), "game_id")
    agg = dated.groupBy("season_key").agg(F.min("game_date").alias("first_date"),
                                          F.max("game_date").alias("last_date"),
                                          F.countDistinct("game_id").alias("games"))
    return agg.select("season_key", F.concat(F.year("first_date").cast("string"), F.lit("-"),
                                             F.year("last_date").cast("string")).alias("season"),
                      "first_date", "last_date", "games")


def _cells_map(headers, cells):
    """Map header -> cell text; cells missing at the end give null values."""
    return F.map_from_entries(F.transform(headers, lambda h, i: F.struct(h.alias("k"), F.get(cells, i).alias("v"))))


def season_box_rows(parsed: DataFrame) -> DataFrame:
    """Player rows of every box page: names row k paired with stats row k per side."""
    sides = []
    for side in ("home", "away"):
        names, stats = F.col(f"{side}_names"), F.col(f"{side}_stats")
        sides.append(F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_text").alias("team_text"),
            names.headers.alias("name_headers"), stats.headers.alias("stat_headers"),
            F.arrays_zip(F.coalesce(names.rows, F.array()).alias("n"),
                         F.coalesce(stats.rows, F.array()).alias("s")).alias("pairs")))
    rows = parsed.select("game_id", "date_text", F.explode(F.array(*sides)).alias("x"))
    rows = rows.select("game_id", "date_text", "x.side", PG.stripped(F.col("x.team_text")).alias("team"),
                       "x.name_headers", "x.stat_headers",
                       F.posexplode("x.pairs").alias("row_no", "pair"))
    names_map = _cells_map(F.col("name_headers"), F.col("pair.n"))
    stats_map = F.when(F.col("pair.s").isNotNull(), _cells_map(F.col("stat_headers"), F.col("pair.s")))
    rows = rows.select("game_id", "side", "team", F.col("row_no").cast("int"),
                       F.element_at(names_map, F.lit("No")).alias("starting"),
                       F.element_at(names_map, F.lit("No No.1")).alias("no"),
                       F.element_at(names_map, F.lit("Name")).alias("name"),
                       stats_map.alias("stats"),
                       PG.page_date(F.col("date_text")).alias("game_date"))
    return rows.where(~F.col("starting").eqNullSafe(V.BOX_TOTAL_ROW))


def season_box_table(parsed: DataFrame, schedule: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Season table of published player box scores with season key and label."""
    headers = parsed.select("game_id", PG.page_date(F.col("date_text")).alias("game_date"))
    labels = season_labels(headers, schedule).select("season_key", "season")
    rows = season_box_rows(parsed)
    rows = rows.join(schedule.select("game_id", "season_key"), "game_id", "left")
    rows = rows.join(labels, "season_key", "left")
    return rows.select("game_id", "season_key", "season", "game_date", "side", "team", "row_no", "starting", "no",
                       "name", "stats")


def season_completeness_gate(box_table: DataFrame, seasons: DataFrame) -> DataFrame:
    """Whether each season's table has dressed_per_side * 2 * planned_games rows."""
    counts = box_table.groupBy("season_key").agg(F.count(F.lit(1)).alias("player_rows"))
    gate = seasons.select("season_key", (F.col("dressed_per_side") * 2 * F.col("planned_games"))
                          .cast("long").alias("expected"))
    out = gate.join(counts, "season_key", "left").withColumn("player_rows", F.coalesce("player_rows", F.lit(0)))
    return out.select("season_key", F.col("player_rows").cast("long"), "expected",
                      (F.col("player_rows") == F.col("expected")).alias("complete"))


def published_totals_check(box_pages: DataFrame) -> DataFrame:
    """Published totals that differ from the sum of their players' rows, and sides whose two tables
    differ in length (``stat`` 'rows'), from parsed box pages."""
    number = lambda text: F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))
    no_rows = F.array().cast("array<array<string>>")
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.coalesce(f"{side}_names.rows", no_rows).alias("names"),
                               F.coalesce(f"{side}_stats.rows", no_rows).alias("stats"), F.col(f"{side}_stats.headers").alias("headers"))
                      for side in ("home", "away")])
    players = F.slice("stats", F.lit(1), F.greatest(F.size("stats") - 1, F.lit(0)))
    total = lambda i: F.aggregate(players, F.lit(0).cast("long"), lambda sum_, row: sum_ + F.coalesce(number(F.get(row, i)), F.lit(0)))
    checks = F.transform("headers", lambda header, i: F.struct(
        header.alias("stat"), total(i).alias("computed"), number(F.get(F.get("stats", F.size("stats") - 1), i)).alias("published")))
    length = F.struct(F.lit("rows").alias("stat"), F.size("names").cast("long").alias("computed"), F.size("stats").cast("long").alias("published"))
    rows = box_pages.select("game_id", F.explode(sides).alias("s")).select("game_id", "s.*")
    checks = F.when(F.size("stats") > 0, F.concat(F.array(length), checks)).otherwise(F.array(length))
    rows = rows.select("game_id", "side", F.explode(checks).alias("c")).select("game_id", "side", "c.*")
    checked = [header for _, header in STAT_INT_COLUMNS]
    return rows.where(F.col("stat").isin("rows", *checked) & ~F.col("computed").eqNullSafe(F.col("published")))


#: Columns of a player's line, and the published ones that they come from.
LINE_COLUMNS = [("seconds", "seconds"), ("points", "pts"), *[(c, c) for k in ("fg2", "fg3", "fg", "ft") for c in (f"{k}_made", f"{k}_att")],
                ("assists", "ast"), ("rebounds", "reb"), ("dunks", "dunks"), ("steals", "stl"), ("blocks", "blk"), ("fouls", "fouls"),
                ("good_defense", "good_def"), ("turnovers", "tov")]


def official_player_lines(box_pages: DataFrame, report_total: DataFrame, schedule: DataFrame) -> DataFrame:
    """One line per player and game: the published one where its side adds up, else the commentary's.

    A name listed twice counts once, as first on the page. ``plus_minus`` is the commentary's.
    """
    typed = box_score_typed(season_box_rows(box_pages), "side", "row_no")
    usable = typed.join(published_totals_check(box_pages).select("game_id", "side").distinct(), ["game_id", "side"], "left_anti")
    games = schedule.select("game_id", "home_team_id", "away_team_id")
    usable = usable.join(games, "game_id").withColumn("team_id", F.when(F.col("side") == "home", F.col("home_team_id")).otherwise(F.col("away_team_id")))
    line = F.struct("row_no", "starting", *[F.col(p).cast("long").alias(c) for c, p in LINE_COLUMNS])
    published = usable.groupBy("game_id", "team_id", clean_text(F.col("name")).alias("player")).agg(F.min_by(line, "row_no").alias("p"))
    commentary = report_total.join(games.select("game_id"), "game_id", "left_semi").select(
        "game_id", "team_id", "player", F.struct(*[c for c, _ in LINE_COLUMNS]).alias("c"), "plus_minus")
    keys = ["game_id", "team_id", "player"]
    left, right = published.alias("l"), commentary.alias("r")
    both = left.join(right, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys], "full")
    is_published = F.col("p").isNotNull()
    return both.select(*[F.coalesce(f"l.{k}", f"r.{k}").alias(k) for k in keys],
                       F.when(is_published, "published").otherwise("commentary").alias("source"), F.col("p.starting").alias("starting"),
                       *[F.when(is_published, F.col(f"p.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c, _ in LINE_COLUMNS], "plus_minus")


def box_score_typed(box_table: DataFrame, *also: str) -> DataFrame:
    """Published box-score text as typed numbers per player and game (with the columns ``also``)."""
    rows = box_table.where(F.col("name").isNotNull())
    minute = F.element_at(F.col("stats"), F.lit("MIN"))
    m = F.regexp_extract(minute, r"^([0-9]+):([0-9]{2})$", 1)
    s = F.regexp_extract(minute, r"^([0-9]+):([0-9]{2})$", 2)
    seconds = F.when(minute.rlike(r"^[0-9]+:[0-9]{2}$"), m.cast("int") * 60 + s.cast("int"))
    typed = [F.expr(f"try_cast(element_at(stats, '{header}') AS INT)").alias(name)
             for name, header in STAT_INT_COLUMNS]
    return rows.select("game_id", "team", "name", (F.col("starting") == "*").alias("starting"),
                       seconds.cast("int").alias("seconds"), *typed, *also)


RECONCILED_STATS = [("points", "pts"), ("fg2_made", "fg2_made"), ("fg2_att", "fg2_att"), ("fg3_made", "fg3_made"),
                    ("fg3_att", "fg3_att"), ("ft_made", "ft_made"), ("ft_att", "ft_att"), ("rebounds", "reb"),
                    ("assists", "ast"), ("steals", "stl"), ("blocks", "blk"), ("dunks", "dunks"),
                    ("turnovers", "tov"), ("fouls", "fouls")]


def box_score_reconciliation(report_total: DataFrame, typed: DataFrame, teams: DataFrame) -> DataFrame:
    """Differences between published box scores and totals computed from the commentary."""
    names = F.broadcast(teams.select("team_id", F.col("team_name").alias("team")))  # fixed-size dimension
    computed = report_total.join(names, "team_id", "left").select(
        "game_id", "team", F.col("player").alias("_key"), F.col("player").alias("c_player"),
        *[F.col(c).alias(f"c_{c}") for c, _ in RECONCILED_STATS])
    published = typed.select("game_id", "team", clean_text(F.col("name")).alias("_key"),
                             F.col("name").alias("p_player"),
                             *[F.col(p).cast("long").alias(f"p_{p}") for _, p in RECONCILED_STATS])
    joined = computed.join(published, ["game_id", "team", "_key"], "full")
    # Keep games present on both sides (a window over the game, no second pass over either input).
    game = Window.partitionBy("game_id")
    joined = joined.withColumns({
        "_has_c": F.max(F.col("c_player").isNotNull().cast("int")).over(game),
        "_has_p": F.max(F.col("p_player").isNotNull().cast("int")).over(game),
    }).where((F.col("_has_c") == 1) & (F.col("_has_p") == 1))
    pairs = F.array(*[F.struct(F.lit(c).alias("stat"),
                               F.coalesce(F.col(f"c_{c}"), F.lit(0)).cast("long").alias("computed"),
                               F.col(f"p_{p}").alias("published"),
                               F.col("c_player").isNotNull().alias("has_c"),
                               F.col("p_player").isNotNull().alias("has_p"))
                     for c, p in RECONCILED_STATS])
    out = joined.select("game_id", "team", F.col("_key").alias("player"), F.explode(pairs).alias("x"))
    out = out.select("game_id", "team", "player", "x.stat", "x.computed",
                     F.when(F.col("x.has_p"), F.col("x.published")).alias("published"))
    return out.where(~F.col("computed").eqNullSafe(F.col("published")))
