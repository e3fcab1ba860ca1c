"""Text helpers shared by the document and question jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points, plus the information separators U+001C to
# U+001F, which str.split() also treats as whitespace.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space and trim both ends."""
    return F.trim(F.regexp_replace(text, WHITESPACE_CLASS + "+", " "))


def normalize_question(text: Column) -> Column:
    """Question text for matching repeats: spacing normalised, every character lower-cased on its own.

    ``lower`` alone writes a final sigma and a dotted I by other rules.
    """
    return F.lower(F.translate(normalize_whitespace(text), "\u03a3\u0130", "\u03c3i"))


def is_blank(text: Column) -> Column:
    """True for null text or text made only of whitespace."""
    return text.isNull() | (F.length(normalize_whitespace(text)) == 0)

