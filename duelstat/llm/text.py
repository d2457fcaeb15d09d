"""Column expressions for words and lines, shared by the corpus jobs.

A word is a run of characters other than the space and the ASCII controls from tab to
carriage return, whatever the locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; meant for short strings such as host names."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_columns(df) -> Column:
    """All columns of ``df`` packed in one, so that none can clash with a working column."""
    return F.struct(*[df[f"`{name}`"].alias(name) for name in df.columns])
