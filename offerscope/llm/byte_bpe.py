"""Token ids of whole texts by exact byte-pair merging, for byte-level and for word-end vocabularies.

Both kinds are merged by tiktoken, which joins any two neighbours whose bytes
together are a token.  That equals the merge list of the vocabulary file as long
as every token, encoded by itself, stays one token.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import regex
import tiktoken

from .memo import per_worker

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
# White space as PIECES understands it.
WHITE_RUN = re.compile("[\t-\r \x85\xa0  -     　]+")
#: Longer runs of white space are encoded apart: matching PIECES takes memory in proportion to a run.
LONG_RUN = 100_000


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself, or the next from U+0100."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = (b for b in range(256) if b not in kept)
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(moved)}


def _byte_encoder(vocabulary: str) -> Callable[[str], bytes]:
    spec = json.loads(vocabulary)
    byte_of = printable_bytes()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
    one_piece = tiktoken.Encoding("one-piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        ids, done = array("I"), 0
        for run in WHITE_RUN.finditer(text) if len(text) > LONG_RUN else ():
            if run.end() - run.start() > LONG_RUN:
                # The last character goes to what follows, unless nothing does.
                ends_text = run.end() == len(text) or text.startswith(tuple(special), run.end())
                stop = run.end() if ends_text else run.end() - 1
                ids.extend(encoding.encode(text[done : run.start()], allowed_special="all"))
                ids.extend(one_piece.encode_ordinary(text[run.start() : stop]))
                done = stop
        ids.extend(encoding.encode(text[done:], allowed_special="all"))
        return ids.tobytes()

    return encode


def encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the JSON text of a byte-level BPE whose ids follow its merges.
    """
    return per_worker("byte_bpe_" + hashlib.md5(vocabulary.encode()).hexdigest(), lambda: _byte_encoder(vocabulary))


def split_normalized(text: str) -> list[str]:
    """The runs between white space, composed and in lower case."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    text = text.lower()
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python only
        return WHITE_RUN.split(text)
    return text.split()


def _word_end_encoder(vocabulary: str) -> Callable[[str], bytes]:
    spec = json.loads(vocabulary)
    byte_of = printable_bytes()
    ids: dict[str, int] = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    # A space ends every word.  It joins the last byte before anything else is merged.
    singles = {bytes([b]): ids[c] for c, b in byte_of.items()}
    lasts = {bytes([b]) + b" ": ids[c + WORD_END] for c, b in byte_of.items()}
    tokens = singles | lasts
    for token in merged:
        stem = token.removesuffix(WORD_END)
        tokens[bytes(byte_of[c] for c in stem) + (b" " if stem != token else b"")] = ids[token]
    encoding = tiktoken.Encoding(
        "word-bpe", pat_str="[^ ]+ ", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    id_of = np.array(list(tokens.values()), "<u4")
    around_special = re.compile("(" + "|".join(map(re.escape, special)) + ")")

    def plain(text: str) -> bytes:
        words = [w if w.isalpha() else " ".join(WORDS.findall(w)) for w in split_normalized(text)]
        words.append("")
        return id_of[encoding.encode_ordinary(" ".join(words))].tobytes()

    def encode(text: str) -> bytes:
        if "<|" not in text:
            return plain(text)
        parts = around_special.split(text)
        return b"".join(np.array([special[p]], "<u4").tobytes() if i % 2 else plain(p) for i, p in enumerate(parts))

    return encode


def word_end_encoder(vocabulary: str) -> Callable[[str], bytes]:
    """The same for a vocabulary whose tokens mark word ends with ``</w>``, and that ignores case and white space."""
    return per_worker("word_end_" + hashlib.md5(vocabulary.encode()).hexdigest(), lambda: _word_end_encoder(vocabulary))
