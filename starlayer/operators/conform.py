"""Bronze to silver: rename raw columns to warehouse names and type them, keeping every row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from starlayer.functions.casts import lenient_cast


class MissingColumnsError(ValueError):
    """Raised before any write when the input lacks columns the job depends on."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {missing}")


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection; columns not in ``mapping`` pass through unchanged."""
    require_columns(df, mapping.keys())
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Replace columns in place by their lenient conversion to the given types (never fails)."""
    require_columns(df, types.keys())
    schema = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: lenient_cast(c, t, schema[c]) for c, t in types.items()})


def to_silver(
    bronze: DataFrame,
    renames: Mapping[str, str],
    types: Mapping[str, str],
    required: Iterable[str] = (),
) -> DataFrame:
    """Named, typed table with exactly the rows of ``bronze``.

    The required source columns are checked up front, so a malformed extract is refused before
    anything downstream is replaced.
    """
    require_columns(bronze, list(required) + list(renames.keys()))
    return cast_columns(rename(bronze, renames), types)
