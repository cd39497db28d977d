"""A text corpus made ready for training, in five stages over its documents.

Each stage takes (spark, docs, folder) and returns the documents it keeps;
the last returns their tokens and where these lie in packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.llm import jobs, packing, quality_rules, repeats, simhash, toxicity
from offerscope.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base quality rules or a certified cutoff."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang")
    measures = materialize(quality_rules.measured(rows, F.col("row"), F.col("doc_id")), "quality-measures")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    cutoffs = materialize(quality_rules.certified_cutoffs(measures, labels), "quality-cutoffs")
    return quality_rules.judged(measures, cutoffs).where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose probability of being toxic is at least 0.3."""
    model = jobs.toxicity_model(spark, docs, folder)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score(rows, model).where("toxicity.score < 0.3").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of every group of near-duplicates."""
    found = simhash.near_duplicates(docs, width=4, distance=4)
    kept = found.where("row_key = first_key").select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return rows.join(kept, "row_key").dropDuplicates(["row_key"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere out of every text."""
    left = repeats.without_repeats(docs, 200)
    text = F.col("rest.kept_text")
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return left.select(*[changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what remains into training sequences."""
    return packing.pack_documents(docs, jobs.read_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents table, each result written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
