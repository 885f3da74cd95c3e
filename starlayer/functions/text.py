"""Text normal forms for spotting one member delivered under several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_form(text: str | None) -> str | None:
    """NFC, outer white space removed, inner runs collapsed to one space."""
    return None if text is None else " ".join(unicodedata.normalize("NFC", text).split())


def normal_form(text: str | None) -> str | None:
    """The clean form after full case folding.

    Accents are kept: 'Quevária' and 'Quevaria' stay apart, while a decomposed 'Quevária' joins
    its composed spelling.
    """
    return None if text is None else clean_form(text).casefold()


@F.pandas_udf(T.StringType())
def _normal_form_udf(values: pd.Series) -> pd.Series:
    return values.map(normal_form, na_action="ignore")


@F.pandas_udf(T.StringType())
def _clean_form_udf(values: pd.Series) -> pd.Series:
    return values.map(clean_form, na_action="ignore")


def clean_form_col(c: Column | str) -> Column:
    """Column version of :func:`clean_form`; apply it to distinct values, not to every row."""
    return _clean_form_udf(F.col(c) if isinstance(c, str) else c)


def normal_form_col(c: Column | str) -> Column:
    """Column version of :func:`normal_form`; apply it to distinct values, not to every row."""
    return _normal_form_udf(F.col(c) if isinstance(c, str) else c)
