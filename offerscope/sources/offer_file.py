"""One JSON offer file of any size, read as a table of small documents.

A provider publishes its whole price list as one JSON object that may be larger
than any row.  Spark reads such a file in blocks, here as rows that end with a
closing brace.  What a block means depends on what came before it: whether it
starts inside a string, and inside which members.  Both are found by scanning
all blocks at once.  Quotes are counted first; then every block reports which
objects it closes and leaves open, and adding these up from block to block gives
the place where each begins.  A last scan cuts out the entries below
``products`` and ``terms.OnDemand``, whose pieces meet again by SKU.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Shipped by value, so that executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A string, with its closing quote and the colon after a member's name, or a bracket.
TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*(?:(")(?:\s*(:))?|\Z)|[{}\[\]]', re.S)
UNKNOWN = object()
ENTRIES = {("products",): "product", ("terms", "OnDemand"): "terms"}


class BlockScanner:
    """Follows the members of a JSON text that is given in parts.

    ``path`` names the open objects from the root down, whose name is None.
    Without it the scan keeps only what it opens itself, and counts in
    ``closed`` the ends of objects opened before.
    """

    def __init__(self, in_string: bool, path: list[str | None] | None = None):
        self.placed, self.path, self.closed = path is not None, path or [], 0
        self.name: object = None
        self.rest, self.start = ('"', 1) if in_string else ("", 0)
        self.in_string = in_string

    def entry(self) -> str | None:
        """The kind of entry whose object is the innermost open one."""
        return ENTRIES.get(tuple(self.path[1:-1])) if len(self.path) in (3, 4) else None

    def _inside(self) -> tuple[str, str] | None:
        """Kind and SKU of the entry that the scan is in."""
        for depth in (3, 4):
            if len(self.path) >= depth and (kind := ENTRIES.get(tuple(self.path[1 : depth - 1]))):
                return kind, self.path[depth - 1]
        return None

    def read(self, text: str) -> Iterator[tuple[str, str, str]]:
        """(kind, SKU, text) of the entries in the next part; long ones come in several pieces."""
        text = self.rest + text
        start, stop = self.start, len(text)
        for token in TOKEN.finditer(text):
            first = text[token.start()]
            if first == '"':
                if not token[1]:
                    stop = token.start()
                    break
                if token[2]:
                    cut = self.in_string and token.start() == 0
                    self.name = UNKNOWN if cut else text[token.start() : token.end(1)]
            elif first in "{[":
                if self.name is UNKNOWN and self.placed and tuple(self.path[1:]) in ENTRIES:
                    raise ValueError("a SKU holds a closing brace")
                name, self.name = self.name, None
                self.path.append(json.loads(name) if isinstance(name, str) else None)
                if self.entry():
                    start = token.start()
            elif self.path:
                if kind := self.entry():
                    yield kind, self.path[-1], text[start : token.end()]
                self.path.pop()
            else:
                self.closed += 1
        if inside := self._inside():
            yield *inside, text[start:stop]
        self.rest, self.start = text[stop:], 0
        if stop:
            self.in_string = False

    def end(self) -> Iterator[tuple[str, str, str]]:
        """What is left when the last string stays open."""
        if self.rest and (inside := self._inside()):
            yield *inside, self.rest[self.start :]


def _scanned(rows: DataFrame, starts: dict[int, tuple[bool, list | None]], schema: str, cut: bool) -> DataFrame:
    """The entries of every block, or without ``cut`` what each closes and leaves open."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, scanner, at = None, None, 0

        def finish() -> list[tuple]:
            if scanner is None:
                return []
            if cut:
                return [(block, 1 << 40, *piece) for piece in scanner.end()]
            return [(block, scanner.closed, scanner.path)]

        for batch in batches:
            found: list[tuple] = []
            blocks = batch["block"].to_pylist()
            edges = [i for i in range(len(blocks)) if not i or blocks[i] != blocks[i - 1]]
            for first, last in zip(edges, [*edges[1:], len(blocks)]):
                if blocks[first] != block:
                    found += finish()
                    block, at = blocks[first], 0
                    in_string, path = starts[block]
                    scanner = BlockScanner(in_string, path and list(path))
                text = "}".join([*batch["value"].slice(first, last - first).to_pylist(), ""])
                for piece in scanner.read(text):
                    if cut:
                        found.append((block, at, *piece))
                        at += 1
            yield _batch(found)
        yield _batch(finish())

    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64(), pa.int64(), *([pa.string()] * 3 if cut else [pa.list_(pa.string())])]

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return rows.mapInArrow(scan, schema)


def read_offer_file(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, body: one small offer document for each SKU of the file at ``path``.

    The file holds one JSON object in UTF-8, with its members in any order.  A
    file that ends too early, or holds anything after the object, raises an
    error, and so does an entry that is not valid JSON.
    """
    rows = (
        spark.read.option("lineSep", "}")
        .text(path)
        .select("value", F.col("_metadata.file_block_start").alias("block"), F.col("_metadata.file_size").alias("size"))
    )
    quotes = F.regexp_count(F.regexp_replace("value", r"(?s)\\.", F.lit("")), F.lit('"'))
    counted = (
        rows.groupBy("block")
        .agg(F.sum(quotes).alias("quotes"), F.sum(F.octet_length("value") + 1).alias("bytes"), F.max("size").alias("size"))
        .orderBy("block")
        .collect()  # one row for each block of the file
    )
    starts: dict[int, tuple[bool, list | None]] = {}
    n_quotes = 0
    for r in counted:
        starts[r.block] = (n_quotes % 2 == 1, None)
        n_quotes += r.quotes
    # Text after the last brace is a row too, which the scan takes to end with one more.
    one_more = bool(counted) and sum(r.bytes for r in counted) > counted[0]["size"]

    changes = {r.block: r for r in _scanned(rows, starts, "block long, closed long, opened array<string>", False).collect()}
    path_now: list[str | None] = []
    too_many = 0
    for block, (in_string, _) in starts.items():
        starts[block] = (in_string, path_now)
        closed = changes[block].closed
        too_many += max(closed - len(path_now), 0)
        path_now = path_now[: max(len(path_now) - closed, 0)] + changes[block].opened
    if n_quotes % 2 or path_now or too_many != one_more or not counted:
        raise ValueError(f"{path} does not hold one whole JSON object")

    entries = _scanned(rows, starts, "block long, at long, kind string, sku string, text string", True)

    def joined(kind: str):
        pieces = F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("block", "at", "text"))))
        return F.when(F.size(pieces) > 0, F.array_join(F.transform(pieces, lambda p: p["text"]), ""))

    whole = entries.groupBy("sku").agg(joined("product").alias("product"), joined("terms").alias("terms"))
    name = F.expr("substring(to_json(struct(sku)), 8, length(to_json(struct(sku))) - 8)")
    body = F.concat(
        F.lit('{"products":{'), name, F.lit(":"), "product", F.lit('},"terms":{"OnDemand":{'),
        F.coalesce(F.concat(name, F.lit(":"), "terms"), F.lit("")), F.lit("}}}"),
    )
    return whole.where("product is not null").select(F.col("sku").alias("doc_id"), body.alias("body"))
