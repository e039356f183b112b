"""Stored game pages as nested columns, read by Spark's XML functions.

``page_tree`` turns a page's HTML into the nested ``div``, ``ul`` and ``table`` elements below the
page root; the other functions pick texts, play cells and tables from it by their place in the page.
A page that was cut off gives what it holds up to there. Other markup that isn't balanced gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from courtbook.vocabulary import PAGE_ROOT_ID

#: Elements that have no content and no closing tag.
VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"

_CELL = "_VALUE:string,_colspan:int,_rowspan:int"
_PLAY = "array<struct<ul:array<struct<li:array<string>>>>>"
_PLAYS = f"array<struct<tbody:struct<td:{_PLAY},tr:array<struct<td:{_PLAY}>>>>>"
_TABLE = (f"array<struct<thead:struct<tr:array<struct<th:array<struct<{_CELL}>>>>>,"
          f"tbody:struct<tr:array<struct<td:array<struct<{_CELL}>>>>>>>")
_DATE = "array<struct<li:array<struct<ul:array<struct<li:array<struct<span:array<string>>>>>>>>>"
_TEAM = "div:array<struct<div:array<struct<h6:array<string>>>>>"


def _divs(levels: int, inner: str) -> str:
    return inner if levels == 0 else f"div:array<struct<{_divs(levels - 1, inner)}>>"


#: What each kind of page is read for; everything else in it is skipped.
PLAYS_SCHEMA = f"div array<struct<ul:{_DATE},{_divs(3, f'table:{_PLAYS}')}>>"
BOX_SCHEMA = f"div array<struct<ul:{_DATE},{_divs(3, f'{_TEAM},table:{_TABLE}')}>>"


def _tidy(html: Column) -> Column:
    """From the page root on: no scripts, comments or void elements, and every ``&`` part of an entity."""
    text = F.regexp_extract(html, rf"""(?s)<\w+[^<>]*\bid=["']?{PAGE_ROOT_ID}\b["']?[^<>]*>.*""", 0)
    text = F.regexp_replace(text, rf"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|(?:{VOID_TAGS})\b[^<>]*>)", "")
    return F.regexp_replace(F.replace(text, F.lit("&nbsp;"), F.lit("&#160;")), r"&(?!(?:amp|lt|gt|quot|apos|#\d+|#x[0-9a-fA-F]+);)", "&amp;")


def _closed(text: Column) -> Column:
    """The text of a page that was cut off, with all elements closed that were open at its end."""
    whole = F.regexp_replace(text, r"<[^<>]*\z", "")
    tags = F.regexp_extract_all(whole, F.lit(r"<(/?\w+)[^<>]*(?<!/)>"), F.lit(1))
    still_open = F.aggregate(tags, F.array().cast("array<string>"), lambda stack, tag: F.when(
        F.startswith(tag, F.lit("/")), F.slice(stack, F.lit(2), F.greatest(F.size(stack) - 1, F.lit(0))))
        .otherwise(F.concat(F.array(tag), stack)))
    return F.concat(whole, F.array_join(F.transform(still_open, lambda tag: F.concat(F.lit("</"), tag, F.lit(">"))), ""))


def page_tree(html: Column, schema: str) -> Column:
    """The elements below the page root, as far as ``schema`` names them; null without a page root."""
    text = _tidy(html)
    text = F.when(F.contains(html, F.lit("</html>")), text).otherwise(_closed(text))
    return F.get(F.from_xml(text, schema, {"ignoreSurroundingSpaces": "false"})["div"], 0)


def _at(column: Column, *steps: str | int) -> Column:
    """Follow element names and 1-based places down the tree; null where the page has no such element."""
    for step in steps:
        column = F.get(column, step - 1) if isinstance(step, int) else column[step]
    return column


def date_text(page: Column) -> Column:
    return _at(page, "ul", 1, "li", 2, "ul", 1, "li", 2, "span", 1)


def team_text(page: Column, side: str) -> Column:
    return _at(page, "div", 3, "div", 1, "div", 2, "div", 1 if side == "home" else 3, "div", 1, "h6", 1)


def play_cells(page: Column) -> Column:
    """The texts in each cell of the plays table, as an array per cell in page order."""
    body = _at(page, "div", 4, "div", 2, "div", 1, "table", 1, "tbody")
    cells = F.concat(F.coalesce(body["td"], F.array()),
                     F.coalesce(F.flatten(F.transform(body["tr"], lambda row: F.coalesce(row["td"], F.array()))), F.array()))
    texts = lambda cell: F.flatten(F.transform(cell["ul"], lambda items: F.coalesce(items["li"], F.array())))
    return F.transform(cells, lambda cell: F.transform(F.coalesce(texts(cell), F.array()), lambda text: F.coalesce(text, F.lit(""))))


def _stripped(cell: Column) -> Column:
    return F.btrim(F.coalesce(cell["_VALUE"], F.lit("")), F.lit(" \t\r\n\f\v  　"))


def _spread(cells: Column, value) -> Column:
    """``value`` of each cell, once per column that the cell spans."""
    return F.flatten(F.transform(cells, lambda cell: F.array_repeat(value(cell), F.greatest(F.coalesce(cell["_colspan"], F.lit(1)), F.lit(1)))))


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _headers(rows: Column) -> Column:
    """One name per column from two header rows: the upper text, and the lower one where it differs.

    A pair of texts that occurs again gets ``.1``, ``.2``, … after its lower text.
    """
    upper = _spread(F.get(rows, 0)["th"], lambda cell: F.struct(
        _stripped(cell).alias("text"), ((F.coalesce(cell["_rowspan"], F.lit(1)) > 1) | (F.size(rows) < 2)).alias("deep")))
    lower = F.coalesce(_spread(F.get(rows, 1)["th"], _stripped), F.array().cast("array<string>"))

    def pairs(both: Column) -> Column:
        place = lambda i: F.size(F.filter(F.slice(both["upper"], F.lit(1), i), lambda cell: ~cell["deep"]))
        return F.transform(both["upper"], lambda cell, i: F.struct(cell["text"].alias("top"), F.when(
            cell["deep"], cell["text"]).otherwise(F.coalesce(F.get(both["lower"], place(i)), F.lit(""))).alias("sub")))

    def names(pairs: Column) -> Column:
        def name(pair: Column, i: Column) -> Column:
            earlier = F.size(F.filter(F.slice(pairs, F.lit(1), i), lambda other: other == pair))
            sub = F.when(earlier == 0, pair["sub"]).otherwise(F.concat(pair["sub"], F.lit("."), earlier.cast("string")))
            return F.when(pair["top"] == sub, sub).otherwise(F.btrim(F.concat(pair["top"], F.lit(" "), sub)))
        return F.transform(pairs, name)

    both = F.struct(upper.alias("upper"), lower.alias("lower"))
    return F.coalesce(_once(_once(both, pairs), names), F.array().cast("array<string>"))


def box_table(page: Column, side: str, part: str) -> Column:
    """One box-score table as ``headers`` and ``rows`` of cell texts; null if the page lacks it."""
    table = _at(page, "div", 5 if side == "home" else 6, "div", 2, "div", 1 if part == "names" else 2, "table", 1)
    rows = F.transform(table["tbody"]["tr"], lambda row: F.coalesce(_spread(row["td"], _stripped), F.array()))
    return F.when(table.isNotNull(), F.struct(
        _headers(table["thead"]["tr"]).alias("headers"),
        F.coalesce(rows, F.array().cast("array<array<string>>")).alias("rows")))
