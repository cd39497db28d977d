"""Helpers for comparing DataFrames as multisets of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable(df: DataFrame) -> DataFrame:
    """Maps become sorted entry arrays, so set operations accept every column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def assert_same_rows(got: DataFrame, expected: DataFrame) -> None:
    got = comparable(got.select(*expected.columns))
    expected = comparable(expected)
    missing = expected.exceptAll(got).limit(5).collect()
    extra = got.exceptAll(expected).limit(5).collect()
    assert not missing and not extra, f"missing {missing}; extra {extra}"
    assert got.count() == expected.count()
