"""Near-duplicate documents by SimHash, joined on a grid of bit counts.

A fingerprint's 64 bits are cut into 32 segments of two, and the number of set
bits in each segment places it in a 32-dimensional grid.  The Manhattan
distance of two places never exceeds the number of differing bits, so a range
join on the grid loses no link.  For a distance of d the segments form d + 3
groups; places within d of each other agree in at least three whole groups, so
a fingerprint enters one cell for every three groups.  Only fingerprints that
meet in a cell and lie within d on the grid have their bits compared.

Equal fingerprints are one point of the grid, and each cell yields the links of
a spanning forest rather than all its pairs, so a large group of copies costs
as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.session import materialize

from .components import components

SEED = 42
EVEN_BITS = 0x5555555555555555
SMALL_RUN = 32


def simhash(text: str, width: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; no words give 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(width))))) or [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(shingles)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, width: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", width) for t in texts], dtype="int64")

    return fingerprints(text)


def cell_masks(distance: int) -> list[int]:
    """For every choice of three segment groups, the bits their counts take up (signed)."""
    groups = np.array_split(np.arange(32), distance + 3)
    masks = [sum(3 << (2 * int(s)) for g in chosen for s in g) for chosen in combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near(one: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs lie within ``distance``, on the grid first and then bit by bit."""
    even = np.uint64(EVEN_BITS)
    one_counts = (one & even) + ((one >> np.uint64(1)) & even)
    other_counts = (others & even) + ((others >> np.uint64(1)) & even)
    apart = one_counts ^ other_counts  # counts are 0, 1 or 2: 01 and 11 are one apart, 10 is two
    twos = (apart >> np.uint64(1)) & even
    manhattan = np.bitwise_count(twos) + np.bitwise_count(twos ^ (apart & even))
    close = manhattan <= distance
    close[close] = np.bitwise_count((one ^ others)[close]) <= distance
    return close


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``prints`` that chains of near pairs connect."""
    left, a, b = prints, [], []
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            close = near(np.broadcast_to(one, left.shape), left, distance)
            if close.any():
                reached, left = left[close], left[~close]
                a.append(np.full(len(reached), one))
                b.append(reached)
                waiting.extend(reached)
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def _links(cells: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within every run of equal cells."""
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])) if len(cells) else np.empty(0, int)
    sizes = np.diff(np.append(starts, len(cells)))
    a, b = [prints[:0]], [prints[:0]]
    for start, size in zip(starts[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN]):
        one, other = spanning_links(prints[start : start + size], distance)
        a.append(one)
        b.append(other)
    small = np.repeat(sizes <= SMALL_RUN, sizes)
    cells, prints = cells[small], prints[small]
    for step in range(1, min(SMALL_RUN, len(cells))):
        at = np.flatnonzero(cells[step:] == cells[:-step])
        if not len(at):
            break
        close = near(prints[at], prints[at + step], distance)
        a.append(prints[at][close])
        b.append(prints[at + step][close])
    return np.concatenate(a), np.concatenate(b)


def _link_cells(distance: int, block: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Over (cell, print) rows sorted by cell: links (a, b), and the members of cells above ``block``.

    Members of such a cell are passed on as (a, null, cell, number of the block).
    """

    def rows(a, b, cell=None, number=None):
        n = len(a)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(a.view(np.int64)),
                pa.array(b.view(np.int64)) if b is not None else pa.nulls(n, pa.int64()),
                pa.array(np.full(n, cell, np.int64)) if cell is not None else pa.nulls(n, pa.int64()),
                pa.array(np.full(n, number, np.int32)) if cell is not None else pa.nulls(n, pa.int32()),
            ],
            names=["a", "b", "cell", "block"],
        )

    def link(batches):
        cells, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        large, number = None, 0
        for batch in _then_none(batches):
            if batch is not None:
                cells = np.concatenate([cells, batch["cell"].to_numpy()])
                prints = np.concatenate([prints, batch["print"].to_numpy().view(np.uint64)])
            if large is not None:
                size = int(np.searchsorted(cells != large, True)) if len(cells) else 0
                if size:
                    yield rows(prints[:size], None, large, number)
                    number += 1
                    cells, prints = cells[size:], prints[size:]
                if len(cells):
                    large = None
            if not len(cells):
                continue
            whole = len(cells) if batch is None else int(np.argmax(cells == cells[-1]))
            a, b = _links(cells[:whole], prints[:whole], distance)
            if len(a):
                yield rows(a, b)
            cells, prints = cells[whole:], prints[whole:]
            if block is not None and len(cells) > block:
                large, number = cells[0], 1
                yield rows(prints, None, large, 0)
                cells, prints = cells[:0], prints[:0]

    return link


def _then_none(batches: Iterator) -> Iterator:
    yield from batches
    yield None


LINK_SCHEMA = "a long, b long, cell long, block int"


def links(prints: DataFrame, distance: int, block: int = 50_000) -> DataFrame:
    """a, b: links that connect whatever pairs within ``distance`` connect.

    ``prints`` holds distinct fingerprints in column print.  The members of a
    cell above ``block`` are dealt into blocks, and every two blocks are
    compared in a task of their own.
    """
    # The count of set bits in each segment, without carrying: both bits set, then exactly one.
    counts = F.expr(
        f"shiftleft(print & shiftrightunsigned(print, 1) & {EVEN_BITS}, 1)"
        f" | (print ^ shiftrightunsigned(print, 1)) & {EVEN_BITS}"
    )
    cells = F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(cell_masks(distance))])
    found = materialize(
        prints.select(F.explode(cells).alias("cell"), "print")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_link_cells(distance, block), LINK_SCHEMA),
        "simhash-links",
    )
    members = found.where("cell is not null")
    blocks = members.groupBy("cell").agg(F.max("block").alias("last"))
    between = (
        members.join(blocks, "cell")
        .select("cell", "block", F.explode(F.sequence(F.lit(0), "last")).alias("other"), F.col("a").alias("print"))
        .where("block <> other or last = 0")
        .select(F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "print")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_link_cells(distance, None), LINK_SCHEMA)
    )
    return found.where("cell is null").select("a", "b").union(between.select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, row_key, fingerprint, component_id and first_key for each document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and component_id is the smallest doc_id that links reach.  A null
    text counts as empty and has fingerprint 0, which links like any other.
    row_key is a hash of id and text; first_key is that of the component's
    document with the smallest id (null ids last).
    """
    rows = materialize(
        docs.select(
            "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), fingerprint(F.col("text"), width).alias("print")
        ),
        "simhash-prints",
    )
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    prints = materialize(rows.groupBy("print").agg(smallest.alias("first")), "simhash-distinct")
    linked = components(links(prints.select("print"), distance)).withColumnRenamed("node", "print")
    placed = prints.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
    of_print = placed.select("print", "component").join(firsts, "component").select("print", "first")
    return rows.join(of_print, "print").select(
        "doc_id",
        "row_key",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        F.col("first.row_key").alias("first_key"),
    )
