"""Text cleaning expressions for typed dimension values and questions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the edges of dimension values: space, tab, carriage
# return, line feed and no-break space (U+00A0).
EDGE_SPACE = " \t\r\n\u00a0"
_EDGE_SPACE_RUN = "[ \t\r\n\u00a0]+"
# Any Unicode white space, plus the separator controls Python also treats as space.
_ANY_SPACE_RUN = "(?U)[\\s\\x1c-\\x1f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_edges(c: str | Column) -> Column:
    """Remove leading and trailing space, tab, CR, LF and no-break space."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def canonical_value(c: str | Column) -> Column:
    """Canonical form of a typed dimension value.

    Edge white space removed, each inner run of white space replaced by one
    space, then lower-cased.  Abbreviations are left alone.
    """
    collapsed = F.regexp_replace(_col(c), _EDGE_SPACE_RUN, " ")
    return F.lower(F.btrim(collapsed, F.lit(" ")))


def normalize_question(c: str | Column) -> Column:
    """Lower-case a question, trim it and collapse inner white space runs."""
    collapsed = F.regexp_replace(F.lower(_col(c)), _ANY_SPACE_RUN, " ")
    return F.btrim(collapsed, F.lit(" "))


# Unicode scripts told apart by ``writing_script``, checked in this order; kana
# comes before Han so Japanese text (which mixes both) is labelled Japanese.
SCRIPTS: tuple[tuple[str, str], ...] = (
    ("Hangul", "\\p{IsHangul}"),
    ("Japanese", "[\\p{IsHiragana}\\p{IsKatakana}]"),
    ("Han", "\\p{IsHan}"),
    ("Cyrillic", "\\p{IsCyrillic}"),
    ("Arabic", "\\p{IsArabic}"),
    ("Hebrew", "\\p{IsHebrew}"),
    ("Devanagari", "\\p{IsDevanagari}"),
    ("Thai", "\\p{IsThai}"),
    ("Greek", "\\p{IsGreek}"),
    ("Latin", "\\p{IsLatin}"),
)


def writing_script(c: str | Column) -> Column:
    """The first script of ``SCRIPTS`` with a letter in the text, else 'Other'; null for null text.

    A stand-in for a language label: it separates Chinese from English but not
    Spanish from English.
    """
    text = _col(c)
    expr = F.when(text.isNull(), F.lit(None).cast("string"))
    for name, pattern in SCRIPTS:
        expr = expr.when(text.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("Other"))
