"""Readers for the service's tables and delimited text files, and the text sink."""

from marquee.sources.tables import (
    TABLES,
    load,
    read_labeled_tsv,
    read_lines,
    read_pairs,
    read_purchases,
    read_ratings,
    read_users,
    read_items,
    write_pairs,
)

__all__ = [
    "TABLES",
    "load",
    "read_labeled_tsv",
    "read_lines",
    "read_pairs",
    "read_purchases",
    "read_ratings",
    "read_users",
    "read_items",
    "write_pairs",
]
