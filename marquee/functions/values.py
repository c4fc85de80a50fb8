"""Parsing of raw numeric text: prices and page features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import strip_quotes

# A price after trimming spaces: optional minus, ASCII digits, optionally '.' and one or two digits.
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

PRICE_TYPE = T.DecimalType(18, 2)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _trim_spaces(col) -> Column:
    return F.regexp_replace(_c(col), r"^ +| +\z", "")


def parse_price(col) -> Column:
    """decimal(18,2) of a valid price text, NULL for anything else (including overflow)."""
    t = _trim_spaces(col)
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast(PRICE_TYPE))


def is_valid_price(col) -> Column:
    """True when the price parses (see ``parse_price``); NULL prices are invalid."""
    return parse_price(col).isNotNull()


def parse_feature(col, missing: str = "?", fill: float = 0.0) -> Column:
    """One raw feature: quotes removed, ``missing`` as ``fill``, anything else read as a double.

    An unreadable value becomes NULL instead of failing the whole job.
    """
    s = strip_quotes(col)
    return F.when(s == missing, F.lit(float(fill))).otherwise(s.try_cast("double"))


def parse_features(col, missing: str = "?", fill: float = 0.0) -> Column:
    """``parse_feature`` over an array of raw feature strings."""
    return F.transform(_c(col), lambda x: parse_feature(x, missing, fill))


def clip_negative(col) -> Column:
    """Negative array elements become 0.0 (multinomial naive Bayes needs counts-like input)."""
    return F.transform(_c(col), lambda x: F.when(x < 0, F.lit(0.0)).otherwise(x))
