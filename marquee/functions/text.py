"""String expressions: trimming, tokenizing, title cleaning and year parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A parenthesized run of ASCII word characters, e.g. "(1998)" or "(V)"; titles are cut before
# the first one.
TITLE_SUFFIX = r"\([A-Za-z0-9_]+\)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+\z", "")


def strip_quotes(col) -> Column:
    """Remove every double-quote character, not only an outer pair."""
    return F.translate(_c(col), '"', "")


def single_space_tokens(col, keep_trailing: bool = True) -> Column:
    """Split at every single space (U+0020); case, punctuation and other white space stay.

    Leading and doubled spaces give empty tokens.  With ``keep_trailing=False`` empty pieces at
    the end are dropped, so an empty string gives one empty token and a string of spaces
    gives none.
    """
    c = _c(col)
    if keep_trailing:
        return F.split(c, " ", -1)
    stripped = F.regexp_replace(c, " +\\z", "")
    return F.when((F.length(c) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1)
    )


def word_tokens(col) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased by Unicode rules."""
    pieces = F.filter(F.split(_c(col), r"[^\p{L}\p{N}]+", -1), lambda t: F.length(t) > 0)
    return F.transform(pieces, lambda t: F.lower(t))


def clean_title(col) -> Column:
    """Text before the first parenthesized word, trimmed; the title unchanged without one."""
    c = _c(col)
    pattern = r"(?s)^(.*?)" + TITLE_SUFFIX
    return F.when(c.rlike(TITLE_SUFFIX), strip_ws(F.regexp_extract(c, pattern, 1))).otherwise(c)


def release_year(col, default: int | None = None) -> Column:
    """The last four characters as an integer when they are four ASCII digits, else ``default``.

    ``default`` is NULL unless given (a sentinel such as 1900 can be asked for).
    """
    tail = F.substring(_c(col), -4, 4)
    year = F.when((F.length(_c(col)) >= 4) & tail.rlike("^[0-9]{4}$"), tail.cast("int"))
    return year if default is None else F.coalesce(year, F.lit(int(default)))
