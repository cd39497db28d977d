"""Documents drawn so that the draw resembles a target text.

Words and runs of up to three words fall into hashed buckets.  A bucket's gain
says how much commoner it is in the target than in the corpus, and a document's
weight is the sum of its gains, read from one array.  With Gumbel noise added
to the weights, the highest scores are a draw without replacement in proportion
to the importance of each document.

The lowest score drawn is found without sorting the corpus: a quantile sketch
gives a bracket that should hold it, exact counts above and inside the bracket
prove that it does or widen it, and only rows inside are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.operators.ranking import rank_globally
from offerscope.session import materialize

BUCKETS = 10_000
PART = 1 << 20
#: Letters and digits, with A-Z in lower case, and all bytes of other characters; the rest of ASCII parts words.
IN_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words."""
    data = (text or "").encode().translate(IN_WORDS)
    n_words, found, before, start = 0, [np.empty(0, np.int64)], [], 0
    while start < len(data):
        stop = data.find(b" ", start + PART) + 1 or len(data)
        words = before + data[start:stop].split()
        spaced = [b" " + word for word in words]
        # A checksum continues from that of the run without its last word.
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = map(crc32, spaced[2:], two)
        seen = len(before)
        runs = chain(one[seen:], two[max(seen - 1, 0) :], three)
        found.append(np.fromiter(runs, np.int64) % buckets)
        n_words += len(words) - seen
        before, start = words[-2:], stop
    return n_words, np.concatenate(found)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(features(text.as_py(), buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = summed.toPandas()  # one row for each bucket
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log-likelihood that a feature of each bucket speaks for the target; every bucket counts once more."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(text: Column, gains: np.ndarray) -> Column:
    """n_words, n_features and weight of each text."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = ((n, len(at), gains[at].sum()) for n, at in (features(t, len(gains)) for t in texts))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return weigh(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variable, fixed by the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def _bracket(rows: DataFrame, k: int, n: int, accuracy: int) -> tuple[DataFrame, int]:
    """The rows of a narrow range of scores that holds the ``k``-th highest, and how many rows lie above it."""
    slack = 2 / accuracy
    while True:
        shares = [max(1 - k / n - slack, 0.0), min(1 - k / n + slack, 1.0)]
        low, high = rows.select(F.percentile_approx("score", shares, accuracy)).first()[0]
        inside = F.col("score").between(low, high)
        above, within = rows.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < k <= above + within:
            return rows.where(inside), above
        slack *= 8


def _drawn(rows: DataFrame, k: int, n: int, accuracy: int) -> Column:
    """The condition that a row's score is among the ``k`` highest; ties go to the smaller doc_id."""
    inside, above = _bracket(rows, k, n, accuracy)
    last = rank_globally(inside.select("score", "doc_id"), [F.desc("score"), F.asc("doc_id")])
    score, doc_id = last.where(F.col("rank") == k - above).select("score", "doc_id").first()
    first = F.col("doc_id").isNull()
    tied = first if doc_id is None else first | (F.col("doc_id") <= F.lit(doc_id))
    return (F.col("score") > score) | ((F.col("score") == score) & tied)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, accuracy: int = 10_000
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank for each document; those drawn have a rank, from 1.

    ``percent`` of the documents with at least ``min_words`` words are drawn.
    ``docs`` has doc_id and text, ``target`` has text; null texts count as
    empty, a null doc_id as an empty one that comes first.  Repeated rows score
    alike and are drawn one by one.  Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = docs.select("doc_id", weighed(F.col("text"), gains).alias("w")).select("doc_id", "w.*")
    scored = materialize(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "weights")
    eligible = scored.where(F.col("n_words") >= min_words)
    n = eligible.count()
    k = percent * n // 100
    no_rank = F.lit(None).cast("long")
    if not k:
        return scored.withColumn("rank", no_rank)
    drawn = (F.col("n_words") >= min_words) & _drawn(eligible, k, n, accuracy)
    ranked = rank_globally(scored.where(drawn), [F.desc("score"), F.asc("doc_id")])
    # A repeated row may stand on both sides of the cutoff.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", no_rank))


def drawn_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """The documents that ``resample`` drew, with all their columns."""
    return docs.join(ranks.where("rank is not null").select("doc_id"), "doc_id", "left_semi")
