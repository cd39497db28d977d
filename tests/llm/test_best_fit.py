"""Best-fit packing: every token once, whole pieces, few sequences."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from offerscope.llm import best_fit

TOKENIZERS = Path(os.environ.get("TOKENIZER_DIR", "tokenizers-are-not-here"))
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS.is_dir(), reason="TOKENIZER_DIR names no folder")


def best_fit_decreasing(lengths, capacity):
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(12))
def test_plan_places_every_piece_and_wastes_little(seed):
    rng = np.random.default_rng(seed)
    shapes = [rng.integers(1, 101, 300), rng.geometric(0.05, 400).clip(1, 100), rng.integers(30, 70, 200), [34] * 9, []]
    lengths = [int(x) for x in shapes[seed % 5]]
    plan = best_fit.Plan(Counter(lengths), 100)
    find, seen, used = plan.places(), Counter(), defaultdict(list)
    for length in lengths:
        (sequence,), (offset,) = find(np.array([length]), np.array([seen[length]]))
        seen[length] += 1
        used[int(sequence)].append((int(offset), length))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100 and sum(length > 33 for _, length in places) <= 2
    assert len(used) == plan.sequences <= best_fit_decreasing(lengths, 100) * 1.01 + 1


@needs_tokenizers
def test_documents_are_packed_whole(spark):
    vocabulary = (TOKENIZERS / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(vocabulary)
    texts = [None, "", " \n", "Aé 12!", "one two " * 900, "x" * 3000, "<|endoftext|> b", *("sun moon " * i for i in range(40))]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(4, texts[4], "clash"), (None, "nameless", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    packed = best_fit.pack_whole(docs, vocabulary, capacity=256).collect()
    used, pieces = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r.ids) == r.length and r.start == 256 * r.piece
        used[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.ids))
    for places in used.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    for doc_id, text, _ in rows:
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        parts = sorted(pieces[doc_id])[:: 2 if doc_id == 4 else 1]  # row 4 occurs twice
        assert [i for _, ids in parts for i in ids] == expected
    tokens = sum(r.length for r in packed)
    assert len(used) <= tokens / 256 * 1.05 + 1
    assert best_fit.pack_whole(docs.limit(0), vocabulary).count() == 0


@needs_tokenizers
def test_every_token_stays_one_token():
    """What exact merging by concatenated bytes rests on."""
    from offerscope.llm.word_bpe import WORD_END, WordBpe

    bpe = WordBpe((TOKENIZERS / "word_bpe_49k.json").read_text())
    for token, i in bpe.ids.items():
        stem = token.removesuffix(WORD_END)
        if stem and token not in bpe.special:
            assert bpe.merge(stem, token[len(stem) :]) == [i]
