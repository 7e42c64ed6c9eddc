"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written with an optional sign, allowing surrounding U+0020 spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only.

    Spark's ``trim`` strips the space character alone, so tabs, no-break
    spaces, inner spaces, case and Unicode form are kept.  NULL stays NULL.
    """
    return F.trim(_col(c))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches of the mapping's keys by their values."""
    c = _col(c)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == old, F.lit(new)) if out is None
               else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an integer, optionally signed and space-padded."""
    return _col(c).rlike(INTEGER_TEXT)


def integer_or_null(c: Column | str, dtype: str = "int", padded: bool = False) -> Column:
    """Read an integer, giving NULL for anything else ('-', '', '12.5', overflow).

    ``padded=True`` accepts surrounding U+0020 spaces (delimited exports pad
    numbers); otherwise the text must be the bare digits.
    """
    c = _col(c)
    if padded:
        return F.when(is_integer_text(c), F.trim(c).try_cast(dtype))
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast(dtype))
