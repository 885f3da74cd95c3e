"""Lenient text-to-number conversions that never fail a job.

Raw extracts carry numbers as text in many shapes (``"123"``, ``" 123 "``, ``"123.0"``, ``"1e0"``,
``"1,5"``, ``""``, ``"n/d"``). Silver needs integers for year and month and 32-bit floats for the
measures. These expressions accept the clean shapes, turn everything else into NULL, and behave the
same whether or not the session runs in ANSI mode, because they only ever ``try_cast`` text that a
pattern has already vetted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign and digits, optionally followed by a fractional part, surrounded by white space.
INTEGER_TEXT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
# Decimal notation with an optional exponent, surrounded by white space.
DECIMAL_TEXT = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
# Sign and digits with an optional fractional part, no exponent or comma: plain decimal text.
PLAIN_DECIMAL_TEXT = r"^\s*([+-]?\d+(?:\.\d*)?)\s*$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Text to 32-bit int: trimmed sign and digits; a fractional part is truncated toward zero.

    Anything else ('' , 'n/d', '1,5', exponent forms, values beyond 32 bits) gives NULL.
    """
    digits = F.regexp_extract(_as_column(c).cast("string"), INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("int"))


def lenient_float(c: Column | str) -> Column:
    """Text to the nearest 32-bit float: trimmed decimal or exponent notation, else NULL."""
    number = F.regexp_extract(_as_column(c).cast("string"), DECIMAL_TEXT, 1)
    return F.when(number != "", number.try_cast("float"))


def lenient_double(c: Column | str) -> Column:
    number = F.regexp_extract(_as_column(c).cast("string"), DECIMAL_TEXT, 1)
    return F.when(number != "", number.try_cast("double"))


def plain_decimal_text(c: Column | str) -> Column:
    """The trimmed number of a plain decimal text (no exponent, no comma), else NULL."""
    number = F.regexp_extract(_as_column(c).cast("string"), PLAIN_DECIMAL_TEXT, 1)
    return F.when(number != "", number)


_CONVERTERS = {"int": lenient_int, "float": lenient_float, "double": lenient_double}


def lenient_cast(c: Column | str, target: str, source_type: T.DataType | None = None) -> Column:
    """Cast ``c`` to ``target`` without ever failing.

    Text goes through the vetted converters above; a column that is already numeric is cast
    with ``try_cast`` (a float becoming an int is truncated, as a plain cast does).
    """
    col = _as_column(c)
    if source_type is not None and not isinstance(source_type, T.StringType):
        return col.try_cast(target)
    convert = _CONVERTERS.get(target)
    if convert is None:
        return col.try_cast(target)
    return convert(col)
