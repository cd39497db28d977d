"""The operators applied to a folder of tables; each job takes (spark, folder)."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.session import materialize, run_dir

from . import (
    best_fit,
    html_text,
    neighbours,
    packing,
    quality_rules,
    repeats,
    resampling,
    sharding,
    simhash,
    toxicity,
    warc,
    whitening,
    word_bpe,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 24 shards of nearly equal bytes.

    A document's size is its text in UTF-8 plus 8 bytes for its id.
    """
    docs = _table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    records = materialize(
        docs.select("doc_id", size.alias("size"), crc.alias("text_crc32")).withColumn(
            "slot", sharding.virtual_slot(F.col("doc_id"), F.col("text_crc32"))
        ),
        "shard-records",
    )
    maps = run_dir(spark, "slot-maps")
    sharding.store_map(sharding.edit_map(sharding.slot_sizes(records), 24), maps, 1)
    placed = sharding.place(records, sharding.read_map(spark, maps, 1), ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's junk and keep those that pass the base rules and certified cutoffs."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    measures = materialize(quality_rules.measured(docs, F.col("doc_id")), "quality-measures")
    cutoffs = materialize(quality_rules.certified_cutoffs(measures, labels), "quality-cutoffs")
    return quality_rules.judged(measures, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "stratum",
    )


def held_out() -> Column:
    """A fixed quarter of all documents, never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    return toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out()))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with its significant toxic passages."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, folder))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"),
        "toxicity.passages",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Link documents whose SimHash fingerprints differ in at most four bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), width=4, distance=4)
    return found.select("doc_id", "fingerprint", "component_id")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that occurs elsewhere out of all documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select("row.doc_id", "rest.*").drop("kept_text")


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def ids_crc32(ids: Column) -> Column:
    """The CRC-32 of each list of token ids, as unsigned little-endian numbers of four bytes."""

    @F.pandas_udf("long")
    def checked(lists: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(x.astype("<u4")) for x in lists], dtype="int64")

    return checked(ids)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 256 to 2048; each piece's ids are given as their CRC."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), read_vocabulary("byte_bpe_50k.json"))
    crc = ids_crc32(F.col("ids")).alias("ids_crc32")
    return packed.select(*[crc if name == "ids" else name for name in packed.columns])


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the word-level BPE and decode it again; ids and text are given as their SHA-256."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return word_bpe.round_trip(docs, read_vocabulary("word_bpe_49k.json")).select(
        "row.doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page, laid out as read."""
    return _table(spark, folder, "pages").select("page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read every record back through the index."""
    archives = run_dir(spark, "warc")
    index = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_records(index, archives).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def sample_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth part of all documents that is most like the benchmark's texts."""
    ranks = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=5)
    return ranks.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all, in steps of 1/256, scaled to unit variance."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("x"))
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))


def pack_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into few sequences of 4096 tokens, cutting only longer ones; ids are given as their CRC."""
    packed = best_fit.pack_whole(_table(spark, folder, "documents"), read_vocabulary("word_bpe_49k.json"))
    crc = ids_crc32(F.col("ids")).alias("ids_crc32")
    return packed.select(*[crc if name == "ids" else name for name in packed.columns])
