"""Passages that repeat anywhere in a corpus, removed byte by byte.

A passage counts as repeated where at least ``length`` bytes also start
somewhere else, in another document or the same one.

Suffixes are not sorted from every byte.  Any two equal windows of ``length``
bytes choose the same anchors (the smallest hashes of 32 bytes within them),
so it is enough to look at the suffixes that start at anchors shared by two
places.  Where a place's whole surroundings occur again, all of them repeat.
For the others, which lie where a repeat ends, the surroundings are compared:
the suffixes of one anchor are sorted, their common-prefix lengths form an
interval tree, and a stack scan visits its intervals.  Within an interval the
members are compared to the left; those whose left and right extensions reach
``length`` together are the occurrences of a maximal repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.session import materialize

ANCHOR = 32
SLICE = 1 << 20
MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
NOTHING = 0xFF  # never part of UTF-8


def _mix(h: np.ndarray) -> np.ndarray:
    h = h * MULTIPLIERS[0]
    h ^= h >> np.uint64(32)
    return h


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """best over every ``width`` neighbouring values, from running results within blocks."""
    n = len(values)
    padded = np.concatenate([values, np.repeat(values[-1:], -n % width)]).reshape(-1, width)
    ahead = best.accumulate(padded, axis=1).ravel()
    back = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: n - width + 1], ahead[width - 1 : n])


def _anchors(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of joined texts that end at ``ends``."""
    n, width = len(data) - ANCHOR + 1, length - ANCHOR + 1
    padded = data + bytes(8)
    eight = np.empty(len(data), np.uint64)
    for shift in range(8):
        part = np.frombuffer(padded, "<u8", (len(padded) - shift) // 8, shift)
        eight[shift::8] = part[: len(eight[shift::8])]
    h = _mix(eight[:n])
    for step in range(8, ANCHOR, 8):
        h = _mix(h + eight[step : step + n])
    h |= np.uint64(1)
    lowest = _sliding(np.minimum, h, width)
    for end in ends[:-1]:  # windows that reach into the next text choose nothing
        lowest[max(end - length + 1, 0) : end] = 0
    none = np.zeros(width - 1, np.uint64)
    chosen = _sliding(np.maximum, np.concatenate([none, lowest, none]), width)
    at = np.flatnonzero(chosen == h)
    return at, h[at]


def _surroundings(data: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """A row for each position: the bytes that windows of ``length`` around its anchor can hold."""
    index = at[:, None] + np.arange(ANCHOR - length, length)
    inside = (index >= start[:, None]) & (index < end[:, None])
    return np.where(inside, data[np.clip(index, 0, len(data) - 1)], np.uint8(NOTHING))


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    words = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))).view(np.uint64)
    total = np.zeros(len(rows), np.uint64)
    for column in range(words.shape[1]):
        total = _mix(total + words[:, column])
    return total


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            texts = batch["text"].cast(pa.binary()).to_pylist()
            group: list[int] = []
            size = 0
            for i, text in enumerate([*texts, None]):
                if group and (text is None or size + len(text) > SLICE):
                    yield rows(keys[group], [texts[j] for j in group])
                    group, size = [], 0
                if text is not None and len(text) >= length:
                    group.append(i)
                    size += len(text)

    def rows(keys, texts):
        data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
        if len(texts) > 1:
            at, h = _anchors(data, ends, length)
        else:  # one text of any length, in overlapping slices
            parts = []
            for start in range(0, len(data) - length + 1, SLICE):
                part = data[start : start + SLICE + length - 1]
                found, h = _anchors(part, np.array([len(part)]), length)
                parts.append((start + found, h))
            at, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
            h = np.concatenate([p[1] for p in parts])[first]
        of = np.searchsorted(ends, at, side="right")
        starts = ends - [len(t) for t in texts]
        context = np.concatenate(
            [np.empty(0, np.uint64)]
            + [
                _hash_rows(_surroundings(np.frombuffer(data, np.uint8), at[p], starts[of[p]], ends[of[p]], length))
                for p in np.array_split(np.arange(len(at)), len(at) // 20_000 + 1)
            ]
        )
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys[of]),
                pa.array((at - starts[of]).astype(np.int32)),
                pa.array(h.view(np.int64)),
                pa.array(context.view(np.int64)),
            ],
            names=["row_key", "at", "anchor", "context"],
        )

    return find


def _take_contexts(length: int):
    """The bytes before and from each wanted position of a text."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, places in zip(
                batch["row_key"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["places"].to_pylist()
            ):
                for p in places:
                    at = p["at"]
                    before, after = text[max(at - length + ANCHOR, 0) : at], text[at : at + length]
                    out.append((key, at, p["anchor"], p["alone"], p["many"], before, after))
            columns = list(zip(*out)) or [()] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["row_key", "at", "anchor", "alone", "many", "before", "after"],
            )

    return take


def common_length(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many leading bytes the rows of a and b share, up to ``most``."""
    differ = a != b
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1]), most)


def intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) for every interval of the tree over neighbouring common-prefix lengths.

    ``common[i]`` is shared by suffixes i and i + 1; children come before their parents.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > depth:
            deeper, first = stack.pop()
            yield deeper, first, i
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def _matrix(values: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    joined = b"".join(v.ljust(width, b"\xff") for v in values)
    return np.frombuffer(joined, np.uint8).reshape(-1, width), np.array([len(v) for v in values])


def repeat_extents(before: list[bytes], after: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats reach to the left and right of one anchor, for each place; 0 and 0 where none does.

    ``after`` must be sorted.
    """
    left, left_size = _matrix([b[::-1] for b in before], length - ANCHOR)
    right, right_size = _matrix(after, length)
    reach = np.zeros((2, len(before)), np.int64)
    rank = np.empty(len(before), np.int64)
    rank[sorted(range(len(before)), key=lambda i: before[i][::-1])] = np.arange(len(before))
    shared = common_length(right[1:], right[:-1], np.minimum(right_size[1:], right_size[:-1]))
    for depth, first, last in intervals(shared.tolist()):
        members = first + np.argsort(rank[first : last + 1])
        a, b = members[1:], members[:-1]
        lefts = common_length(left[a], left[b], np.minimum(left_size[a], left_size[b]))
        longest = np.maximum(np.append(lefts, -1), np.append(-1, lefts))
        repeated = longest + depth >= length
        found = members[repeated]
        reach[0, found] = np.maximum(reach[0, found], longest[repeated])
        reach[1, found] = np.maximum(reach[1, found], depth)
    return reach[0], reach[1]


def _scan_anchors(length: int):
    """Over contexts sorted by anchor and suffix: the repeats around places that occur once."""

    def spans(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchors, alone = table["anchor"].to_numpy(), table["alone"].to_numpy()
        before, after = table["before"].to_pylist(), table["after"].to_pylist()
        edges = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1], [True]]))
        reach = np.zeros((2, len(anchors)), np.int64)
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                reach[:, a:b] = repeat_extents(before[a:b], after[a:b], length)
        found = np.flatnonzero(alone & (reach[1] > 0))
        at = table["at"].to_numpy()[found]
        yield pa.RecordBatch.from_arrays(
            [
                table["row_key"].take(found).combine_chunks(),
                pa.array(anchors[found]),
                pa.array((at - reach[0, found]).astype(np.int32)),
                pa.array((at + reach[1, found]).astype(np.int32)),
            ],
            names=["row_key", "passage", "start", "stop"],
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # of the last anchor, which may go on in the next batch
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            if not len(anchors):
                continue
            whole = int(np.argmax(anchors == anchors[-1]))
            if whole or (waiting and waiting[0]["anchor"][0].as_py() != anchors[-1]):
                yield from spans(pa.Table.from_batches([*waiting, batch.slice(0, whole)]))
                waiting = []
            waiting.append(batch.slice(whole))
        if waiting:
            yield from spans(pa.Table.from_batches(waiting))

    return scan


def _spans_of_many(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many different surroundings for one task: every window counted by its hash."""
    back = F.explode(F.sequence(F.lit(0), F.length("before"))).alias("back")
    left = F.expr("substring(before, length(before) - back + 1, back)")  # right() would count characters
    window = F.xxhash64("anchor", "back", left, F.expr(f"substring(after, 1, {length} - back)"))
    windows = (
        contexts.select("*", back).where(F.length("after") + F.col("back") >= length).withColumn("window", window)
    )
    again = windows.groupBy("window").count().where("count > 1").select("window")
    return (
        windows.where("alone")
        .join(again, "window")
        .groupBy("row_key", F.col("anchor").alias("passage"), "at")
        .agg((F.col("at") - F.max("back")).alias("start"), (F.col("at") - F.min("back") + length).alias("stop"))
        .select("row_key", "passage", F.col("start").cast("int"), F.col("stop").cast("int"))
    )


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_spans(docs: DataFrame, length: int = 200, one_task: int = 50_000) -> DataFrame:
    """row_key, passage, start, stop: where each document (doc_id, text) holds a repeated passage.

    Byte offsets; spans may overlap and may end beyond the text.  row_key is a
    hash of id and text, so rows equal in both share their spans.  Occurrences
    of one passage share its number.  Anchors with more than ``one_task``
    different surroundings are spread over many tasks.
    """
    texts = docs.select(row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    anchors = materialize(
        texts.mapInArrow(_find_anchors(length), "row_key long, at int, anchor long, context long"), "repeat-anchors"
    )
    # Written first, so that the join has no aggregation of its own and Spark can split a hot anchor.
    shared = materialize(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "repeat-shared")
    places = materialize(anchors.join(shared, "anchor"), "repeat-places")
    contexts = materialize(
        places.groupBy("anchor", "context").agg(
            F.count("*").alias("n"), F.min(F.struct("row_key", "at")).alias("place")
        ),
        "repeat-surroundings",
    )
    whole = places.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"]).select(
        "row_key",
        F.col("anchor").alias("passage"),
        F.greatest(F.col("at") - length + ANCHOR, F.lit(0)).alias("start"),
        (F.col("at") + length).alias("stop"),
    )
    edges = contexts.groupBy("anchor").agg(F.count("*").alias("different"), F.min("n").alias("least"))
    wanted = (
        contexts.join(edges.where("different > 1 and least = 1"), "anchor")
        .select(
            "place.row_key",
            F.struct(
                "place.at", "anchor", (F.col("n") == 1).alias("alone"), (F.col("different") > one_task).alias("many")
            ).alias("place"),
        )
        .groupBy("row_key")
        .agg(F.collect_list("place").alias("places"))
    )
    surroundings = materialize(
        texts.join(wanted, "row_key")
        .dropDuplicates(["row_key"])
        .mapInArrow(
            _take_contexts(length),
            "row_key long, at int, anchor long, alone boolean, many boolean, before binary, after binary",
        ),
        "repeat-contexts",
    )
    ends = (
        surroundings.where("not many")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "after")
        .mapInArrow(_scan_anchors(length), "row_key long, passage long, start int, stop int")
    )
    return whole.union(ends).union(_spans_of_many(surroundings.where("many"), length))


def merge(spans: list[dict], size: int) -> list[tuple[int, int]]:
    """Disjoint (start, stop) within ``size`` bytes, touching ones joined."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], min(s["stop"], size)) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def cut(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(e for span in spans for e in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def whole_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without characters that they cover only in part."""
    out = []
    for start, stop in spans:
        while start < stop and data[start] & 0xC0 == 0x80:
            start += 1
        while start < stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop -= 1
        if start < stop:
            out.append((start, stop))
    return out


REMAINING = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def remaining(text: Column, spans: Column) -> Column:
    """What is left of a text without its spans; kept_text keeps characters whole."""

    @F.pandas_udf(REMAINING)
    def left(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, s in zip(texts, spans):
            data = (t or "").encode()
            merged = merge(s if s is not None else [], len(data))
            kept = cut(data, merged)
            readable = cut(data, whole_characters(data, merged)).decode() if merged else t
            out.append((len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), readable))
        return pd.DataFrame(out, columns=[field.split()[0] for field in REMAINING.split(", ")])

    return left(text, spans)


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` as column row, with column rest: what remains of each text (see ``remaining``)."""
    spans = (
        repeated_spans(docs, length)
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    return (
        docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
        .join(spans, "row_key", "left")
        .select("row", remaining(F.col("row.text"), F.col("spans")).alias("rest"))
    )
