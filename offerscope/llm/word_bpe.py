"""BPE encoding by speculation: guess the tokens, verify them, merge only where the guess fails.

A word is first cut greedily into the longest tokens of the vocabulary.  A
sequence of tokens is what exact merging would give if, and only if, every two
neighbours merge to themselves when they stand alone.  All neighbouring pairs
of all new words are looked up at once in the sorted list of pairs known to be
compatible; pairs seen for the first time are settled by merging their joined
text, and words with an incompatible pair are merged exactly.

The vocabulary is a BPE with word ends (``</w>``) that lower-cases its input
and drops white space; encoding equals that of the tokenizers library.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.models import BPE

from .byte_bpe import WORD_END, WORDS, printable_bytes, split_normalized
from .memo import Memo, per_worker

PART = 1 << 20
#: More pairs than this are not kept from one part to the next.
PAIRS = 1 << 20


def _marked(word: str) -> str:
    """A word with its end folded into its last character, so that no match can part them."""
    return word[:-1] + chr(0xE000 + ord(word[-1]))


class WordBpe:
    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.exact = {
            "": BPE(self.ids, merges, cache_capacity=0),
            WORD_END: BPE(self.ids, merges, cache_capacity=0, end_of_word_suffix=WORD_END),
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.special_ids = {"\n" + t: array("i", [i]).tobytes() for t, i in self.special.items()}
        self.around_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.of_byte = {b: c for c, b in printable_bytes().items()}
        self.longest_match = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if token != WORD_END:
                stem = token.removesuffix(WORD_END)
                self.longest_match.add_word(token if stem == token else _marked(stem), i)
        self.longest_match.make_automaton()
        self.pairs = np.empty(0, np.int64)  # first id << 32 | second id, sorted
        self.compatible = np.empty(0, bool)
        # The ids of each chunk between spaces, as little-endian 32-bit integers.
        self.ids_of = Memo(limit=64 << 20)

    def merge(self, word: str, end: str = WORD_END) -> list[int]:
        """Exact BPE of a word, or with no ``end`` of a part within one."""
        return [token.id for token in self.exact[end].tokenize(word)]

    def _stays(self, first: int, second: int) -> bool:
        joined = self.tokens[first] + self.tokens[second]
        stem = joined.removesuffix(WORD_END)
        return self.merge(stem, joined[len(stem) :]) == [first, second]

    def _check(self, pairs: np.ndarray) -> np.ndarray:
        """Which pairs stay two tokens when merged by themselves."""
        at = np.searchsorted(self.pairs, pairs)
        known = np.zeros(len(pairs), bool)
        if len(self.pairs):
            known = self.pairs[np.minimum(at, len(self.pairs) - 1)] == pairs
        new = np.unique(pairs[~known])
        if len(new):
            if len(self.pairs) > PAIRS:
                self.pairs, self.compatible = self.pairs[:0], self.compatible[:0]
                return self._check(pairs)
            stays = [self._stays(p >> 32, p & 0xFFFFFFFF) for p in new.tolist()]
            merged = np.concatenate([self.pairs, new])
            order = np.argsort(merged, kind="stable")
            self.pairs = merged[order]
            self.compatible = np.concatenate([self.compatible, np.array(stays)])[order]
            at = np.searchsorted(self.pairs, pairs)
        return self.compatible[at]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words given in the vocabulary's characters."""
        if not words:
            return []
        marked = list(map(_marked, words))
        matches = list(self.longest_match.iter_long("".join(marked)))
        last, ids = np.array(matches, np.int64).T
        of_word = np.searchsorted(np.cumsum(list(map(len, marked))), last, side="right")
        inner = np.flatnonzero(of_word[1:] == of_word[:-1])
        failing = np.zeros(len(words), bool)
        failing[of_word[inner[~self._check((ids[inner] << 32) | ids[inner + 1])]]] = True
        edges = np.searchsorted(of_word, np.arange(len(words) + 1)).tolist()
        guesses = ids.tolist()
        return [
            self.merge(word) if failed else guesses[a:b]
            for word, failed, a, b in zip(words, failing.tolist(), edges, edges[1:])
        ]

    def learn(self, chunks: Iterable[str]) -> dict[str, bytes]:
        """The ids of chunks without white space."""
        words = [[c] if c.isalpha() else WORDS.findall(c) for c in chunks]
        encoded = iter(self.encode_words([self._spell(w) for ws in words for w in ws]))
        return {c: array("i", chain.from_iterable(islice(encoded, len(ws)))).tobytes() for c, ws in zip(chunks, words)}

    def _spell(self, word: str) -> str:
        plain = word.isascii() and word.isprintable()
        return word if plain else "".join(map(self.of_byte.__getitem__, word.encode()))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; None counts as empty."""
        ids: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for text in texts:
            ids.append([])
            for part in _parts(text or ""):
                waiting.append((len(ids) - 1, self._chunks(part)))
                size += len(part)
                if size >= PART:
                    self._encode_parts(waiting, ids)
                    waiting, size = [], 0
        self._encode_parts(waiting, ids)
        return [b"".join(parts) for parts in ids]

    def _encode_parts(self, parts: list[tuple[int, list[str]]], ids: list[list[bytes]]) -> None:
        """Append the ids of each part to those of its text; words not seen lately are worked out together."""
        different = set().union(*(chunks for _, chunks in parts))
        known = self.special_ids | {c: self.ids_of[c] for c in different if c in self.ids_of}
        fresh = self.learn([c for c in different if c not in known])
        for chunk, found in fresh.items():
            self.ids_of.keep(chunk, found)
        known |= fresh
        for text, chunks in parts:
            ids[text].append(b"".join(map(known.__getitem__, chunks)))

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))

    def _chunks(self, text: str) -> list[str]:
        """The runs between white space, normalized; a special token is one that starts with a line break."""
        if "<|" not in text:
            return split_normalized(text)
        parts = self.around_special.split(text)
        return [c for i, part in enumerate(parts) for c in (["\n" + part] if i % 2 else split_normalized(part))]


def _parts(text: str) -> Iterator[str]:
    """The text cut after spaces into parts of about PART characters."""
    start = 0
    while start < len(text):
        stop = text.find(" ", start + PART) + 1 or len(text)
        yield text[start:stop]
        start = stop


def encoder(vocabulary: str) -> WordBpe:
    """The encoder of this Python process, loaded once."""
    return per_worker("word_bpe_" + hashlib.md5(vocabulary.encode()).hexdigest(), lambda: WordBpe(vocabulary))


def slices(batches: Iterable[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in slices whose texts have about ``size`` bytes, so that what is made of them stays small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, done + size)), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def ids_array(ids: list[bytes]) -> pa.ListArray:
    """Lists of 32-bit ids as an Arrow column."""
    edges = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """row (the columns beside text), n_tokens, ids and the text they decode to, for each document.

    A null text counts as empty and has no ids.
    """

    def trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for docs in slices(batches):
            ids = bpe.encode(docs["text"].to_pylist())
            columns = {
                "row": docs["row"],
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids": ids_array(ids),
                "decoded": pa.array([bpe.decode(np.frombuffer(x, "<i4").tolist()) for x in ids], pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(trip, f"row {row}, n_tokens long, ids array<int>, decoded string")


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text of each list of token ids; null stays null."""

    @F.pandas_udf("string")
    def texts(lists: pd.Series) -> pd.Series:
        bpe = encoder(vocabulary)
        return pd.Series([None if ids is None else bpe.decode(ids.tolist()) for ids in lists], dtype=object)

    return texts(ids)
