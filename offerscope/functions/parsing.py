"""Scalar parsing of price-list values, as native Column expressions.

Every function is ANSI-safe: a value that cannot be read becomes NULL instead of
failing the job, and ``parse_errors`` records which column could not be read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerscope.schemas import MONEY

NOT_AVAILABLE = "Not available in this region"

_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def _no_commas(c: Column) -> Column:
    return F.replace(c, F.lit(","), F.lit(""))


def strip(c: Column) -> Column:
    """Text without white space of any kind at its ends (SQL's trim removes only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def finite(c: Column) -> Column:
    """NaN and infinities become NULL, so comparisons never see them."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def strict_double(c: Column) -> Column:
    """Whole-string numeric conversion to DOUBLE; anything else is NULL."""
    return finite((strip(c)).try_cast("double"))


def strict_int(c: Column) -> Column:
    """Whole-string conversion to INT; '4' reads, '4.5' and 'x' do not."""
    return (strip(c)).try_cast("int")


def money(c: Column) -> Column:
    """Price text as exact money: commas removed, first decimal or whole number.

    '$0.0475' -> 0.0475, '$1' -> 1, '$1,234.50 per GPU' -> 1234.50; text without
    a number or the not-available sentinel gives NULL.
    """
    num = F.regexp_substr(_no_commas(c), F.lit(_NUMBER))
    return F.when(c != F.lit(NOT_AVAILABLE), (num).try_cast(MONEY))


def first_number(c: Column) -> Column:
    """First decimal or whole number in the text, commas removed, as DOUBLE."""
    return (F.regexp_substr(_no_commas(c), F.lit(_NUMBER))).try_cast("double")


def first_int(c: Column) -> Column:
    """First run of digits, commas removed; '3.75GB' gives 3."""
    return (F.regexp_substr(_no_commas(c), F.lit(r"[0-9]+"))).try_cast("int")


def memory_gb(c: Column) -> Column:
    """Memory text such as '16 GiB', '1,952 GiB' or '3.75GB' as GB (GiB and GB count alike).

    Only a number with an optional GiB / GB unit reads; 'NA' or other units give NULL.
    """
    m = F.regexp_extract(
        _no_commas(strip(c)), r"^(" + _NUMBER + r")\s*(?:GiB|GB)?$", 1
    )
    return F.when(m != F.lit(""), (m).try_cast("double"))


def strict_money(c: Column) -> Column:
    """Whole-string conversion of a plain number to exact money."""
    return (strip(c)).try_cast(MONEY)


def parse_errors(*checks: tuple[str, Column, Column]) -> Column:
    """ARRAY<STRING> naming each column whose raw value is present but unreadable.

    ``checks`` holds ``(column name, raw value, parsed value)``; an entry reads
    ``"ram_gb: '1.5 TiB'"``.
    """
    entries = [
        F.when(
            raw.isNotNull() & parsed.isNull(),
            F.format_string("%s: '%s'", F.lit(name), raw),
        )
        for name, raw, parsed in checks
    ]
    if not entries:
        return F.array().cast("array<string>")
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def concat_errors(*arrays: Column) -> Column:
    """Concatenate parse-error arrays, treating NULL as empty."""
    return F.concat(*[F.coalesce(a, F.array().cast("array<string>")) for a in arrays])


def gpu_spec(c: Column) -> Column:
    """Azure GPU text '2X K80' -> struct(count 2, model 'K80', raw count '2X').

    The count is the first token without its last character; the model is the
    second token.  '1/6X A10' keeps the model and has a NULL count.
    """
    tokens = F.split(strip(c), r"\s+")
    first = F.get(tokens, 0)
    count_text = F.regexp_replace(first, r".$", "")
    return F.struct(
        (count_text).try_cast("int").alias("count"),
        F.get(tokens, 1).alias("model"),
        F.when(c.isNotNull(), first).alias("raw_count"),
    )


def attr_value(attrs: Column, text: Column, key: Column) -> Column:
    """GCP cell value: the '<code>-hourly' attribute, else the text; an empty
    result falls back to the trimmed 'default' attribute when present."""
    v = F.coalesce(F.try_element_at(attrs, key), text)
    dflt = F.try_element_at(attrs, F.lit("default"))
    return F.when((v == F.lit("")) & dflt.isNotNull(), strip(dflt)).otherwise(v)


def is_missing_price(v: Column) -> Column:
    """True for NULL, empty and the GCP not-available sentinel."""
    return v.isNull() | (v == F.lit("")) | (v == F.lit(NOT_AVAILABLE))
