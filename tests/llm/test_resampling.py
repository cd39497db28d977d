"""Importance resampling against a plain version of weights, scores and draw."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerscope.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank string, w string"


def plain_features(text):
    lower = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    words = WORD.findall(lower)
    runs = [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r) % 10_000 for r in runs]


def expected_rows(docs, target, percent, least):
    s, t = (Counter(b for text in texts for b in plain_features(text)[1]) for texts in ([x for _, x in docs], target))
    total, wanted = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * wanted)))
    rows = []
    for doc_id, text in docs:
        n_words, at = plain_features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        weight = sum(map(gain, at))
        rows.append([doc_id, n_words, len(at), weight, weight + noise, None])
    long = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(long[: percent * len(long) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture(scope="module")
def texts():
    some = ["red blue Green", "ÄÖ ü 1st 2nd", "blue; green\0red", "x-ray [red] `sky`", "日本 語 sea"]
    made = [(i, " ".join(some[(i * k) % 5] for k in range(1, i % 13))) for i in range(300)]
    return [*made, (300, None), (301, ""), (302, " .,"), (303, "é"), *made[40:60], (None, "sea " * 30), (None, None)]


@pytest.mark.parametrize("percent, accuracy", [(5, 10_000), (40, 10_000), (100, 10_000), (30, 3), (0, 100)])
def test_draw_equals_the_plain_one(spark, texts, percent, accuracy):
    docs = spark.createDataFrame([(*r, None, "kept") for r in texts], SCHEMA)
    target = spark.createDataFrame([("Blue green sea",), (None,), ("the sea, the sky",)], "text string")
    found = resampling.resample(docs, target, percent, 10, accuracy=accuracy)
    expected = expected_rows(texts, ["Blue green sea", None, "the sea, the sky"], percent, 10)
    assert sorted(map(tuple, found.collect()), key=repr) == expected
    drawn = {r.doc_id for r in resampling.drawn_documents(docs, found).collect()}
    assert drawn == {r[0] for r in expected if r[5] is not None and r[0] is not None}


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "one two, three four five\n" * 40
    whole = resampling.features(text)
    monkeypatch.setattr(resampling, "PART", 7)
    n_words, found = resampling.features(text)
    assert n_words == whole[0] == 200 and sorted(found) == sorted(whole[1]) == sorted(plain_features(text)[1])


def test_empty_tables_give_no_draw(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).count() == 0
    docs = spark.createDataFrame([(1, "a b", None, None)], SCHEMA)
    assert resampling.resample(docs, none, 100, 1).select("doc_id", F.col("rank")).collect() == [(1, 1)]
