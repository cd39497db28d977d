"""Quality rules whose cutoffs come with a guarantee.

Each rule measures one kind of junk in a document.  A cutoff for every rule
together is certified on labelled documents of the same stratum (language): an
exact binomial bound must show that they reject at most a set share of good
documents.

The cutoffs are tried in one fixed order, from lenient to strict, that the
labels of good documents have no part in: a step of a rule comes the earlier,
the likelier it is among documents labelled bad than among all.  One stratum is
therefore one test, and the error probability is divided by the number of strata
alone.  Of the certified cutoffs those that separate bad from good best are
used; where nothing can be certified, only the base rules reject.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.session import materialize

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
STEPS = 200

# Each rule as a ratio of the counts, in steps; larger is worse.
RULES = {
    "symbols": "100 * n_symbols / n_words",
    "repeated_words": "200 * n_repeat_words / n_words",
    "repeated_lines": "200 * n_dup_lines / n_lines",
    "long_words": "8 * word_chars / n_words",
    "short_words": "200 * n_words / word_chars",
}


def count_text(text: str) -> tuple[int, ...]:
    """The counts named in COUNTS; words are runs between ASCII white space."""
    data = text.encode()
    words = data.split()
    spaces = len(data) - len(data.translate(None, SPACES))
    lines = [line for line in data.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        times, end = Counter(triples), 0
        for i, triple in enumerate(triples):
            if times[triple] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (
        len(words),
        len(text) - spaces,
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
    )


def text_counts(text: Column) -> Column:
    names = [field.split()[0] for field in COUNTS.split(", ")]

    @F.pandas_udf(COUNTS)
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t or "") for t in texts], columns=names, dtype="int64")

    return counted(text)


def measured(docs: DataFrame, *keep: Column) -> DataFrame:
    """``keep``, stratum, the counts, base_failed and one step per rule for each document.

    A null text counts as empty, a null language is a stratum of its own.
    """
    steps = F.struct(*[F.expr(f"coalesce(int(least({STEPS}, {rule})), 0)").alias(name) for name, rule in RULES.items()])
    return (
        docs.select(*keep, F.coalesce("lang", F.lit("")).alias("stratum"), text_counts(F.col("text")).alias("counts"))
        .select("*", "counts.*")
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn("steps", F.when(~F.col("base_failed"), steps))
        .drop("counts")
    )


def most_rejections(good: int, risk: float, error: float) -> int:
    """The most rejections among ``good`` documents that still prove a rate of at most ``risk``.

    The largest k with P(Binomial(good, risk) <= k) <= error, or -1.
    """
    k = np.arange(1, int(good * risk) + 1, dtype=float)
    terms = np.log((good - k + 1) / k) + math.log(risk / (1 - risk))
    chance = np.exp(good * math.log1p(-risk) + np.concatenate([[0.0], np.cumsum(terms)]))
    return int(np.searchsorted(np.cumsum(chance), error, side="right")) - 1


def _suspicion(measures: DataFrame, bad: DataFrame) -> DataFrame:
    """stratum, rule, step, suspicion: how much likelier a step or a larger one is among bad documents than among all.

    It never falls from one step to the next, and only steps that occur are listed.
    """
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"steps.{r}").alias("step")) for r in RULES]))
    steps = (
        measures.join(bad.withColumn("bad", F.lit(1)), "doc_id", "left")
        .select("stratum", "bad", rule.alias("r"))
        .groupBy("stratum", "r.rule", "r.step")
        .agg(F.count("*").alias("n"), F.count("bad").alias("bad"))
    )
    every = Window.partitionBy("stratum", "rule")  # at most one row for each step
    above = every.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    up_to = every.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    share = {c: F.sum(c).over(above) / F.greatest(F.sum(c).over(every), F.lit(1)) for c in ("n", "bad")}
    lift = steps.select("stratum", "rule", "step", (share["bad"] / share["n"]).alias("lift"))
    return lift.select("stratum", "rule", "step", F.max("lift").over(up_to).alias("suspicion"))


def certified_cutoffs(
    measures: DataFrame, labels: DataFrame, false_rejection: float = 0.02, error: float = 0.05
) -> DataFrame:
    """stratum, cutoffs (rule to the largest step it keeps).

    All rules together reject at most ``false_rejection`` of a stratum's good
    documents, in every stratum at once, with probability 1 - ``error``.  With
    four strata and 2%, a stratum needs about 220 labelled good documents.
    Labels that are null or contradict each other are left out.
    """
    measures = measures.where("not base_failed").select("doc_id", "stratum", "steps")
    label = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other")
        .select("doc_id", "quality")
    )
    suspicion = materialize(_suspicion(measures, label.where("quality = 0").select("doc_id")), "quality-suspicion")
    by_rule = suspicion.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("rule", "step"), "suspicion"))).alias("of")
    )
    worst = F.greatest(*[F.col("of")[F.struct(F.lit(r).alias("rule"), F.col(f"steps.{r}").alias("step"))] for r in RULES])
    counted = (
        measures.join(label, "doc_id")
        .join(by_rule, "stratum")
        .groupBy("stratum", worst.alias("level"))
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    )
    tests = Window.partitionBy(F.lit(0))  # of a few rows: one for each stratum and level
    every = Window.partitionBy("stratum")
    above = every.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)

    @F.pandas_udf("long")
    def allowed(good: pd.Series, strata: pd.Series) -> pd.Series:
        return pd.Series([most_rejections(n, false_rejection, error / s) for n, s in zip(good, strata)], dtype="int64")

    gain = F.expr("bad_above / greatest(bads, 1) - good_above / greatest(goods, 1)")
    certified = (
        counted.withColumn("strata", F.size(F.collect_set("stratum").over(tests)))
        .withColumn("goods", F.sum("good").over(every))
        .withColumn("bads", F.sum("bad").over(every))
        .withColumn("good_above", F.sum("good").over(above))
        .withColumn("bad_above", F.sum("bad").over(above))
        .where((F.col("good_above") <= allowed("goods", "strata")) & (F.col("level") > 1))
        .withColumn("gain", gain)
        .where("gain > 0")
        .groupBy("stratum")
        .agg(F.max_by("level", F.struct("gain", "level")).alias("level"))
    )
    return (
        suspicion.join(certified, "stratum")
        .groupBy("stratum", "rule")
        .agg(F.coalesce(F.max(F.when(F.col("suspicion") < F.col("level"), F.col("step"))), F.lit(-1)).alias("step"))
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("cutoffs"))
    )


def judged(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measures`` with kept: false where the base rules or a certified cutoff reject."""
    failed = F.lit(False)
    for name in RULES:
        failed = failed | F.coalesce(F.col(f"steps.{name}") > F.col("cutoffs")[name], F.lit(False))
    return measures.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~failed)
