"""Packing documents into training sequences of several lengths.

Documents go to the tier of the shortest sequence that holds them; what is
longer than the longest tier first fills whole sequences of it.  Each tier is
packed from its longest piece down.  The gap that stays is filled from the same
and the shorter tiers, by the longest piece that fits, or else by the start of
one that is cut there, so sequences are full but for the last of a task.
Sequences of a tier are then dealt to step groups of equally many tokens, the
costliest (by attention within documents) spread first.

Every task packs the documents it reads: nothing is shuffled, and a task holds
only the pieces still waiting for a sequence.
"""

from __future__ import annotations

import struct
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .byte_bpe import encoder

TIERS = (256, 512, 1024, 2048)
WAITING = 2000
STEPS_AT_ONCE = 8


@dataclass(order=True)
class Piece:
    length: int
    row: int
    start: int
    doc_id: object = field(compare=False)
    ids: bytes = field(compare=False, repr=False)
    doc_tokens: int = field(compare=False)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        split = 4 * length
        return (
            Piece(length, self.row, self.start, self.doc_id, self.ids[:split], self.doc_tokens),
            Piece(
                self.length - length, self.row, self.start + length, self.doc_id, self.ids[split:], self.doc_tokens
            ),
        )


class Packer:
    """Packs pieces into sequences: lists of pieces with the tier they fill."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.pools: dict[int, list[Piece]] = {t: [] for t in tiers}

    def add(self, piece: Piece) -> Iterator[tuple[int, list[Piece]]]:
        """Route a document; yields the longest-tier sequences that it fills alone."""
        while piece.length >= self.tiers[-1]:
            full, piece = piece.cut(self.tiers[-1])
            yield self.tiers[-1], [full]
        self._wait(piece)

    def _wait(self, piece: Piece) -> None:
        if piece.length:
            insort(self.pools[next(t for t in self.tiers if piece.length <= t)], piece)

    def waiting(self) -> int:
        return sum(map(len, self.pools.values()))

    def _fill(self, gap: int, longest: int) -> Piece | None:
        """The longest waiting piece of at most ``gap`` tokens, or the start of a longer one."""
        open_tiers = [t for t in self.tiers if t <= longest and self.pools[t]]
        for tier in reversed(open_tiers):
            at = bisect_right(self.pools[tier], gap, key=lambda p: p.length)
            if at:
                return self.pools[tier].pop(at - 1)
        if not open_tiers:
            return None
        start, rest = self.pools[open_tiers[0]].pop(0).cut(gap)
        self._wait(rest)
        return start

    def pack(self, last: bool = False) -> Iterator[tuple[int, list[Piece]]]:
        """Full sequences, longest tier first; with ``last`` also one that stays short."""
        for tier in reversed(self.tiers):
            while self.pools[tier]:
                pieces, gap = [self.pools[tier].pop()], tier
                gap -= pieces[0].length
                while gap and (piece := self._fill(gap, tier)):
                    pieces.append(piece)
                    gap -= piece.length
                if gap and not last:
                    for piece in pieces:
                        self._wait(piece)
                    return
                yield tier, pieces


def balanced_steps(sequences: list[list[Piece]], steps: int) -> list[int]:
    """A step for each sequence: equally many in each, the costliest dealt back and forth."""
    cost = [sum(p.length**2 for p in pieces) for pieces in sequences]
    step_of = [0] * len(sequences)
    for i, k in enumerate(sorted(range(len(sequences)), key=lambda k: -cost[k])):
        turn, at = divmod(i, steps)
        step_of[k] = at if turn % 2 == 0 else steps - 1 - at
    return step_of


SCHEMA = (
    "doc_id {}, start long, length long, ids array<int>, doc_tokens long,"
    " sequence_id long, offset long, tier int, step_id long"
)


def _pack_task(
    vocabulary: str, end_id: int, tiers: tuple[int, ...], step_tokens: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 40
        encode, packer, end = encoder(vocabulary), Packer(tiers), struct.pack("<I", end_id)
        ready: dict[int, list[list[Piece]]] = {t: [] for t in tiers}
        doc_type, n_rows, n_sequences, n_steps = pa.null(), 0, 0, 0

        def rows(tier: int, sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal n_sequences, n_steps
            steps = max(1, -(-len(sequences) * tier // step_tokens))
            columns: list[list] = [[] for _ in range(9)]
            for pieces, step in zip(sequences, balanced_steps(sequences, steps)):
                offset = 0
                for p in pieces:
                    row = (p.doc_id, p.start, p.length, np.frombuffer(p.ids, "<i4"), p.doc_tokens)
                    for column, value in zip(columns, (*row, first_id + n_sequences, offset, tier, first_id + n_steps + step)):
                        column.append(value)
                    offset += p.length
                n_sequences += 1
            n_steps += steps
            types = [doc_type, *[pa.int64()] * 2, pa.list_(pa.int32()), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            names = [part.split()[0] for part in SCHEMA.split(",")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        def collect(sequences: Iterator[tuple[int, list[Piece]]]) -> Iterator[pa.RecordBatch]:
            for tier, pieces in sequences:
                ready[tier].append(pieces)
                if len(ready[tier]) * tier >= STEPS_AT_ONCE * step_tokens:
                    yield rows(tier, ready[tier])
                    ready[tier] = []

        for batch in batches:
            doc_type = batch["doc_id"].type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text or "") + end
                n_rows += 1
                yield from collect(packer.add(Piece(len(ids) // 4, n_rows, 0, doc_id, ids, len(ids) // 4)))
                if packer.waiting() >= 2 * WAITING:
                    yield from collect(packer.pack())
        yield from collect(packer.pack(last=True))
        for tier, sequences in ready.items():
            if sequences:
                yield rows(tier, sequences)

    return pack


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 1, tiers: tuple[int, ...] = TIERS, step_tokens: int = 1 << 15
) -> DataFrame:
    """The tokens of every document and where they lie: one row for each piece of it in a sequence.

    ``vocabulary`` is the JSON text of a byte-level BPE; ``end_id`` follows each
    document, so a null or empty text is one token.  ``tiers`` are the sequence
    lengths in rising order.  start and length count the document's tokens,
    offset those before the piece in its sequence.  The ids of a sequence's
    pieces, joined in the order of their offsets, are the sequence.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _pack_task(vocabulary, end_id, tiers, step_tokens), SCHEMA.format(docs.schema["doc_id"].dataType.simpleString())
    )
