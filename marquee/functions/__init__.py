"""Column expressions used across the jobs; all are built-in Spark expressions (no Python UDFs)."""

from marquee.functions.text import (
    clean_title,
    release_year,
    single_space_tokens,
    strip_ws,
    strip_quotes,
    word_tokens,
)
from marquee.functions.values import (
    PRICE_PATTERN,
    is_valid_price,
    parse_feature,
    parse_features,
    parse_price,
    clip_negative,
)
from marquee.functions.time import hour_of_day, time_of_day, utc_timestamp
from marquee.functions.vectors import cosine, dot, dot_literal, l2_norm, one_hot, scale

__all__ = [
    "clean_title",
    "release_year",
    "single_space_tokens",
    "strip_ws",
    "strip_quotes",
    "word_tokens",
    "PRICE_PATTERN",
    "is_valid_price",
    "parse_feature",
    "parse_features",
    "parse_price",
    "clip_negative",
    "hour_of_day",
    "time_of_day",
    "utc_timestamp",
    "cosine",
    "dot",
    "dot_literal",
    "l2_norm",
    "one_hot",
    "scale",
]
