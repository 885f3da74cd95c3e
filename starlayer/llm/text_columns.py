"""Column expressions over whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; none for a null text."""
    inner = F.btrim(text, F.lit(WHITE))
    return F.when(F.length(inner) > 0, F.split(inner, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and use it many times within one expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def text_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes that stand for the text (null as empty)."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("_key1"), F.xxhash64(F.lit(1), text).alias("_key2")]
