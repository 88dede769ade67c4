"""Text expressions: Unicode white-space splitting, word tokens, sentences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.cleaning import col_of

# Unicode white space: ASCII controls \t..\r, the separators \x1c..\x1f, space, NEL, NBSP,
# Ogham space, the en/em spaces U+2000..U+200A, line and paragraph separators,
# narrow NBSP, medium mathematical space and the ideographic space.
WHITE_SPACE = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
NON_SPACE_RUN = f"[^{WHITE_SPACE}]+"
# A word is a run of letters, marks, decimal digits or underscore; any other
# non-space character is a token of its own.
WORD_CHARS = r"\p{L}\p{M}\p{Nd}_"
WORD_OR_SYMBOL = f"[{WORD_CHARS}]+|[^{WORD_CHARS}{WHITE_SPACE}]"
SENTENCE_BREAK = f"(?<=[.!?])[{WHITE_SPACE}]+"
EDGE_SPACE = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"


def whitespace_tokens(c: str | Column) -> Column:
    """Tokens split on runs of Unicode white space (punctuation stays attached)."""
    return F.regexp_extract_all(col_of(c), F.lit(NON_SPACE_RUN), 0)


def terms(c: str | Column, stop_words: Sequence[str]) -> Column:
    """White-space tokens without the (case-sensitive) stop words, then lower-cased."""
    stops = F.array(*[F.lit(w) for w in stop_words])
    kept = F.filter(whitespace_tokens(c), lambda t: ~F.array_contains(stops, t))
    return F.transform(kept, lambda t: F.lower(t))


def word_tokens(c: str | Column) -> Column:
    """Word and single-symbol tokens in order."""
    return F.regexp_extract_all(col_of(c), F.lit(WORD_OR_SYMBOL), 0)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), EDGE_SPACE, "")


def sentences(c: str | Column) -> Column:
    """Sentences ending at '.', '!' or '?' before white space, or at the end; trimmed, empties dropped."""
    parts = F.split(col_of(c), SENTENCE_BREAK)
    return F.filter(F.transform(parts, strip_space), lambda s: F.length(s) > 0)


def occurrences(c: str | Column, keyword: str) -> Column:
    """Non-overlapping occurrences of a literal keyword (case-sensitive)."""
    c = col_of(c)
    removed = F.replace(c, F.lit(keyword), F.lit(""))
    return ((F.length(c) - F.length(removed)) / F.lit(len(keyword))).cast("int")
