"""The physical plans keep the work distributed and the scans pruned."""

import pytest

from offerscope import jobs


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_search_is_a_pruned_top_k(spark, sf001):
    plan = _formatted(jobs.search_offers(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(cpus,4.0), GreaterThanOrEqual(ram_gb,8.0), IsNotNull(price_hr)" in plan
    assert (
        "ReadSchema: struct<provider:string,offer_id:string,name:string,cpus:double,ram_gb:double,"
        "price_hr:decimal(18,10)>" in plan
    )


def test_document_ingestion_has_no_shuffle(spark, sf001):
    plan = _formatted(jobs.aws_catalog(spark, sf001))
    assert "SortMergeJoin" not in plan and "HashAggregate" not in plan
