"""Documents packed whole into as few training sequences as possible.

Pieces are packed by length alone, so a plan needs only how many pieces there
are of each length: a table that never has more rows than a sequence has
tokens, however large the corpus.  Pieces longer than a third of a sequence are
matched first: the longest with the longest that fits beside it, at most two to
a sequence.  Shorter ones then fill the smallest gap that holds them.  Pieces of
one length are interchangeable, and a step of the plan settles many at once:
those with certain numbers among the pieces of their length go to a run of
equally filled sequences.

Numbering the pieces of a length takes no sort: every task counts its own, and
the counts of the tasks before it are added.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerscope.session import materialize

from .byte_bpe import word_end_encoder
from .word_bpe import ids_array, slices

CAPACITY = 4096


class Fill(NamedTuple):
    """Pieces of ``length``, from number ``first_piece``, go by ``each`` to sequences from ``first_sequence``."""

    length: int
    first_piece: int
    each: int
    first_sequence: int
    offset: int


class Plan:
    """Where pieces go, given how many there are of each length."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        self.left, self.placed = dict(counts), defaultdict(int)
        self.fills: list[Fill] = []
        self.sequences = 0
        self.gaps: list[int] = []  # in rising order; runs[gap] holds (first sequence, how many)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._match_large()
        self._fit_small()

    def _place(self, length: int, each: int, first: int, n: int, gap: int) -> int:
        """Put ``each`` pieces into each of ``n`` sequences with this gap; returns the gap that stays."""
        self.fills.append(Fill(length, self.placed[length], each, first, self.capacity - gap))
        self.placed[length] += each * n
        self.left[length] -= each * n
        return gap - each * length

    def _open(self, first: int, n: int, gap: int) -> None:
        if n and gap:
            if not self.runs[gap]:
                insort(self.gaps, gap)
            self.runs[gap].append((first, n))

    def _match_large(self) -> None:
        large = sorted(length for length, n in self.left.items() if n and length > self.capacity // 3)
        while large:
            longest = large[-1]
            fits = bisect_right(large, self.capacity - longest) - 1
            mate = large[fits] if fits >= 0 else None
            if mate == longest and self.left[longest] == 1:
                mate = large[fits - 1] if fits else None
            if mate is None:
                n = self.left[longest]
                gap = self._place(longest, 1, self.sequences, n, self.capacity)
            elif mate == longest:
                n = self.left[longest] // 2
                gap = self._place(longest, 2, self.sequences, n, self.capacity)
            else:
                n = min(self.left[longest], self.left[mate])
                gap = self._place(longest, 1, self.sequences, n, self.capacity)
                gap = self._place(mate, 1, self.sequences, n, gap)
            self._open(self.sequences, n, gap)
            self.sequences += n
            large = [x for x in large if self.left[x]]

    def _fit_small(self) -> None:
        for length in sorted((length for length, n in self.left.items() if n), reverse=True):
            while n_left := self.left[length]:
                at = bisect_left(self.gaps, length)
                if at == len(self.gaps):
                    n = -(-n_left // (self.capacity // length))
                    self._open(self.sequences, n, self.capacity)
                    self.sequences += n
                    continue
                gap = self.gaps[at]
                first, n = self.runs[gap].pop()
                if not self.runs[gap]:
                    self.gaps.pop(at)
                each = min(gap // length, n_left)
                filled = min(n, n_left // each)
                self._open(first, filled, self._place(length, each, first, filled, gap))
                self._open(first + filled, n - filled, gap)

    def places(self):
        """A function from lengths and numbers of pieces to their sequences and offsets."""
        table = np.array(sorted(self.fills), np.int64).reshape(-1, 5)
        lengths, firsts, each, sequences, offsets = table.T

        def find(length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.searchsorted((lengths << 48) | firsts, (length << 48) | number, side="right") - 1
            turn, place = np.divmod(number - firsts[at], each[at])
            return sequences[at] + turn, offsets[at] + place * length

        return find


def pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids of every piece, with its task and its number there among its length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_end_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for docs in slices(batches):
            at, numbers, starts, ids = [], [], [], []
            for row, text in enumerate(docs["text"].to_pylist()):
                tokens = encode(text or "") + end
                for start in range(0, len(tokens) // 4, capacity):
                    piece = tokens[4 * start : 4 * (start + capacity)]
                    at.append(row)
                    starts.append(start)
                    ids.append(piece)
                    numbers.append(seen[len(piece) // 4])
                    seen[len(piece) // 4] += 1
            start = pa.array(starts, pa.int64())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": docs["doc_id"].take(pa.array(at, pa.int32())),
                    "piece": pa.array([s // capacity for s in starts], pa.int32()),
                    "start": start,
                    "length": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids": ids_array(ids),
                    "task": pa.array([task] * len(ids), pa.int32()),
                    "number": pa.array(numbers, pa.int64()),
                }
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, piece int, start long, length long, ids array<int>, task int, number long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_whole(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, ids, sequence_id, offset for every piece of every document.

    ``vocabulary`` is the JSON text of a BPE with word ends.  ``end_id`` follows
    each document, so a null or empty text is one token.  Only documents longer
    than ``capacity`` are cut, into full sequences and a rest.  Repeated rows are
    packed as often as they occur; other columns are left out.
    """
    found = materialize(pieces(docs, vocabulary, end_id, capacity), "pieces")
    by_task = found.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = by_task.groupBy("length").agg(F.sum("n")).collect()  # at most one row for each length up to capacity
    places = Plan(dict(map(tuple, counts)), capacity).places()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (
        found.join(before, ["length", "task"])
        .withColumn("place", place("length", F.col("number") + F.col("before")))
        .select("doc_id", "piece", "start", "length", "ids", "place.*")
    )
