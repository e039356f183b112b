"""Find and remove passages that occur more than once in a collection of texts.

Equal passages meet through anchors. Each window of ``length`` bytes is anchored at its byte string
of half that length with the least hash, so equal windows have equal anchors at the same place.
Neighbouring windows with one anchor form a region. Regions that share an anchor are compared column
by column: one symbol of each region enters per round, which updates the sorted order of what has
been read and the common prefixes of neighbours in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from courtbook.llm.columns import HASHED_BYTES, RollingHash, text_slices, utf8
from courtbook.session import materialize, release

#: Anchors with more different regions than this are compared window by window in many tasks.
RIVALS = 500

#: Regions that one task compares at a time.
BATCH = 4096


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width`` values."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def regions(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The regions of texts that lie one after another: which text, first window, windows and anchor."""
    half = length // 2
    usable = np.flatnonzero(np.diff(bounds) >= length)
    if not len(usable):
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "windows", "at", "anchor", "region")}
    hashed = RollingHash(data)
    starts = np.arange(len(data) - half + 1)
    grams = hashed(starts, starts + half)
    place = np.uint64((1 << len(data).bit_length()) - 1)
    anchors = (sliding_minimum(grams & ~place | starts.astype(np.uint64), length - half + 1) & place).astype(np.int64)

    inside = np.zeros(len(data) + 1, np.int8)
    inside[bounds[:-1][usable]] += 1
    inside[bounds[1:][usable] - length + 1] -= 1
    windows = np.flatnonzero(np.cumsum(inside, dtype=np.int8))
    own = anchors[windows]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(windows) > 1) | (np.diff(own) != 0)]))
    number = np.diff(np.append(first, len(windows)))
    start, anchor = windows[first], own[first]
    text = np.searchsorted(bounds, start, side="right") - 1
    return {"text": text, "start": start - bounds[text], "windows": number, "at": anchor - start,
            "anchor": grams[anchor].view(np.int64), "region": hashed(start, start + number + length - 1).view(np.int64)}


def repeated_windows(contents: list[bytes], at: np.ndarray, length: int) -> list[np.ndarray]:
    """For each region, which of its windows also occur at their anchor's place in another one.

    ``at`` is the place of the anchor in each region. Columns are read from the right. A column sorts
    the regions by its symbol and then by their order so far; the common prefix of two new neighbours
    is one more than the least one between them before.
    """
    sizes = np.array(list(map(len, contents)))
    left = int(at.max())
    columns = np.zeros((left + int((sizes - at).max()), len(contents)), np.uint16)
    for k, (content, offset) in enumerate(zip(contents, left - at)):
        columns[offset:offset + len(content), k] = np.frombuffer(content, np.uint8) + np.uint16(1)  # 0 stands for no symbol
    order, common = np.arange(len(contents)), np.zeros(len(contents) + 1, np.int32)
    found = np.zeros(columns.shape, bool)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        sorted_ = np.argsort(symbols, kind="stable")
        symbols = symbols[sorted_]
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        between = np.stack([sorted_[same - 1] + 1, sorted_[same] + 1], axis=1).ravel()
        longer = np.minimum.reduceat(common, between)[::2] + 1 if len(same) else 0
        common = np.zeros_like(common)
        common[same] = longer
        order = order[sorted_]
        long = common >= length
        found[column, order] = long[:-1] | long[1:]
    return [found[offset:offset + size - length + 1, k] for k, (size, offset) in enumerate(zip(sizes, left - at))]


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])]


def _key() -> list[Column]:
    """Names a row: its id, which may repeat or be null, and a hash of its text."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, spans``: what is covered by ``length``-byte strings that start elsewhere too.

    Texts count as UTF-8. ``spans`` holds ``start`` and ``end`` in bytes, and may overlap. Rows without
    a repeated passage are left out. Repeated rows are documents of their own, so they repeat each other.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=HASHED_BYTES):
            found = regions(*utf8(part["text"]), length)
            rows = part.select(["doc_id", "text_hash"]).take(pa.array(found.pop("text")))
            yield pa.record_batch([*rows.columns, *map(pa.array, found.values())], [*rows.schema.names, *found])

    schema = "doc_id long, text_hash long, start long, windows long, at long, anchor long, region long"
    everywhere = materialize(documents.select(*_key(), "text").mapInArrow(find, schema), "regions")
    often = everywhere.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = materialize(everywhere.join(often, "anchor"), "regions")
    release(everywhere)

    classes = materialize(shared.groupBy("anchor", "region", "at").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "start", "windows")).alias("first")), "classes")
    whole = shared.join(classes.where("n > 1").select("anchor", "region", "at"), ["anchor", "region", "at"]).select(
        "doc_id", "text_hash", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end"))

    rivals = classes.groupBy("anchor").agg(F.count("*").alias("rivals"), F.min("n").alias("least")).where("rivals > 1 and least = 1")
    contents = _contents(documents, classes.join(rivals, "anchor"), length)
    contested = materialize(contents.dropDuplicates(["doc_id", "text_hash", "anchor", "start"]), "contents")  # one of repeated rows
    spans = whole.union(_by_columns(contested.where(F.col("rivals") <= RIVALS), length))
    spans = spans.union(_by_windows(contested.where(F.col("rivals") > RIVALS), length))
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _contents(documents: DataFrame, classes: DataFrame, length: int) -> DataFrame:
    """Add the bytes of the first region of each class."""
    wanted = classes.groupBy(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")).agg(
        F.collect_list(F.struct("anchor", "at", "n", "rivals", "first.start", "first.windows")).alias("regions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [(doc_id, text_hash, x["anchor"], x["at"], x["n"], x["rivals"], x["start"], text[x["start"]:x["start"] + x["windows"] + length - 1])
                    for doc_id, text_hash, text, found in zip(*(part[x].to_pylist() for x in ("doc_id", "text_hash")),
                                                              part["text"].cast(pa.binary()).to_pylist(), part["regions"].to_pylist())
                    for x in found]
            kinds = [pa.int64()] * 7 + [pa.binary()]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                  ["doc_id", "text_hash", "anchor", "at", "n", "rivals", "start", "content"])

    joined = documents.select(*_key(), "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    return joined.select("doc_id", "text_hash", "text", "regions").mapInArrow(
        cut, "doc_id long, text_hash long, anchor long, at long, n long, rivals long, start long, content binary")


def _by_columns(contents: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows in regions that occur once, by comparing all regions of an anchor."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            while len(held) >= BATCH + RIVALS:
                anchors = held["anchor"].to_numpy()
                end = int(np.searchsorted(anchors, anchors[BATCH]))  # where the anchor of that row begins
                yield spans_of(held.slice(0, end))
                held = held.slice(end)
        if held is not None and len(held):
            yield spans_of(held)

    def spans_of(rows: pa.RecordBatch) -> pa.RecordBatch:
        flags = repeated_windows(rows["content"].to_pylist(), rows["at"].to_numpy(), length)
        found = [(doc_id, text_hash, start + a, start + b + length)
                 for doc_id, text_hash, start, n, own in zip(*(rows[x].to_pylist() for x in ("doc_id", "text_hash", "start", "n")), flags)
                 if n == 1 for a, b in runs(own)]
        columns = zip(*found) if found else [[]] * 4
        return pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["doc_id", "text_hash", "start", "end"])

    return contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "doc_id long, text_hash long, start long, end long")


def _by_windows(contents: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many regions: their windows are counted by hash, over all tasks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "content"):
            data, bounds = utf8(part["content"])
            number = np.diff(bounds) - length + 1
            row = np.repeat(np.arange(len(part)), number)
            place = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            start = bounds[:-1][row] + place
            rows = part.select(["doc_id", "text_hash", "anchor", "n"]).take(pa.array(row))
            yield pa.record_batch([*rows.columns, pa.array(part["start"].to_numpy()[row] + place), pa.array(part["at"].to_numpy()[row] - place),
                                   pa.array(RollingHash(data)(start, start + length).view(np.int64))],
                                  [*rows.schema.names, "start", "at", "window"])

    windows = contents.mapInArrow(cut, "doc_id long, text_hash long, anchor long, n long, start long, at long, window long")
    keys = ["anchor", "at", "window"]
    often = windows.groupBy(*keys).count().where("count > 1").select(*keys)
    return windows.where("n = 1").join(often, keys).select("doc_id", "text_hash", "start", (F.col("start") + length).alias("end"))


def passages(spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Join spans whose repeated windows follow each other. Spans that only touch or overlap are different passages."""
    found = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1] - length + 1:
            found[-1] = found[-1][0], max(found[-1][1], end)
        else:
            found.append((start, end))
    return found


def whole_words(text: bytes, start: int, end: int) -> int:
    """The number of words that lie wholly between two places."""
    cut = sum(0 < at < len(text) and not text[at - 1:at].isspace() and not text[at:at + 1].isspace() for at in (start, end))
    return max(0, len(text[start:end].split()) - cut)


def remove_repeats(documents: DataFrame, length: int, columns: tuple[str, ...] = ("doc_id",), least_words: int = 0) -> DataFrame:
    """``columns`` and ``n_bytes, removed, kept`` of every row.

    ``removed`` lists the maximal runs of bytes in ``repeated_spans`` and ``kept`` is the rest, as
    bytes, since a run may begin within a character. Passages with fewer than ``least_words`` whole
    words stay. A null text counts as empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text, spans in zip(part["text"].cast(pa.binary()).to_pylist(), part["spans"].to_pylist()):
                text, removed, kept, end = text or b"", [], [], 0
                found = passages([(x["start"], x["end"]) for x in spans or ()], length)
                for start, stop in (x for x in found if not least_words or whole_words(text, *x) >= least_words):
                    if removed and start <= end:
                        removed[-1]["end"] = end = max(end, stop)
                    else:
                        kept.append(text[end:start])
                        removed.append({"start": start, "end": stop})
                        end = stop
                rows.append((len(text), removed, b"".join(kept) + text[end:]))
            kinds = (pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary())
            yield pa.record_batch([*part.select(list(columns)).columns, *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))],
                                  [*columns, "n_bytes", "removed", "kept"])

    spans = repeated_spans(documents, length).toDF("id", "hash", "spans")
    rows = documents.select(*{"doc_id": 0, "text": 0} | dict.fromkeys(columns), F.xxhash64("text").alias("text_hash"))
    rows = rows.join(spans, rows["doc_id"].eqNullSafe(spans["id"]) & (rows["text_hash"] == spans["hash"]), "left")
    kept = ", ".join(f"`{name}` {kind}" for name, kind in documents.select(*columns).dtypes)
    return rows.select(*rows.columns).mapInArrow(
        cut, f"{kept}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
