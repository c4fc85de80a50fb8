"""Typed tables from delimited text exports, with lines that do not fit set aside.

An export has one row per line, no header and no quoting: a quote is data, and a delimiter inside a
value makes a line with too many fields.  A line loads if it has exactly its layout's fields and
every typed one can be read; an empty field is null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import cut_lineage
from marquee.sources.snapshots import save


@dataclass(frozen=True)
class Layout:
    """A delimiter and the columns in order, as name and type; an array takes ``repeated`` fields."""

    delimiter: str
    columns: tuple[tuple[str, str], ...]
    repeated: int = 1

    @property
    def fields(self) -> int:
        return sum(self.repeated if kind.startswith("array") else 1 for _, kind in self.columns)


LAYOUTS = {
    "shop_purchases": Layout(",", (("buyer", "string"), ("product", "string"), ("price", "string"))),
    "viewers": Layout("|", (("viewer_id", "long"), ("age", "int"), ("gender", "string"), ("occupation", "string"), ("zip_code", "string"))),
    "films": Layout("|", (("film_id", "long"), ("title", "string"), ("release_date", "string"), ("url", "string"))),
    "film_ratings": Layout("\t", (("viewer_id", "long"), ("film_id", "long"), ("rating", "int"), ("epoch_s", "long"))),
    "web_pages": Layout("\t", (("url", "string"), ("page_id", "long"), ("boilerplate", "string"), ("category", "string"), ("raw_features", "array<string>"), ("label", "int")), 22),
}


def _values(layout: Layout) -> list[tuple[Column, Column]]:
    """For each column its value, and whether its text can be read as its type."""
    out, at = [], 0
    filled = lambda text: F.when(text != "", text)
    for name, kind in layout.columns:
        text = filled(F.get("fields", F.lit(at)))
        if kind.startswith("array"):
            out.append((F.transform(F.slice("fields", at + 1, layout.repeated), filled).alias(name), F.lit(True)))
            at += layout.repeated
        else:
            value = text.try_cast(kind)
            out.append((value.alias(name), text.isNull() | value.isNotNull()))
            at += 1
    return out


def _literal(delimiter: str) -> str:
    """A pattern for just this text.  One escaped sign is split at without compiling a pattern for every line."""
    return f"\\{delimiter}" if len(delimiter) == 1 and delimiter.isascii() and not delimiter.isalnum() else rf"\Q{delimiter}\E"


def split_export(lines: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """The typed rows of an export's ``line`` column, and the lines that don't fit, unchanged."""
    fields = lines.select("line", F.split("line", _literal(layout.delimiter), -1).alias("fields"))
    values = _values(layout)
    readable = F.lit(True)
    for _, good in values:
        readable = readable & good
    checked = fields.withColumn("fits", (F.size("fields") == layout.fields) & readable)
    return checked.where("fits").select(*(value for value, _ in values)), checked.where("not fits").select("line")


def import_exports(spark: SparkSession, text_dir: str, out_dir: str, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """Load every export ``text_dir/<source>`` into ``out_dir/<source>.parquet`` and report on it.

    The tables keep the names that the jobs read, so these run on ``out_dir`` as on any data folder.
    Lines that do not fit go to ``out_dir/quarantine`` (``source``, ``line``).  Returns ``source``,
    ``lines``, ``loaded``, ``distinct_loaded`` (repeated lines once) and ``quarantined``.
    """
    reports, rejected = [], []
    for source, layout in layouts.items():
        lines = spark.read.option("lineSep", "\n").text(f"{text_dir}/{source}").withColumnRenamed("value", "line")
        rows, bad = split_export(lines, layout)
        rows.write.parquet(f"{out_dir}/{source}.parquet")
        rejected.append(bad.select(F.lit(source).alias("source"), "line"))
        loaded = spark.read.parquet(f"{out_dir}/{source}.parquet")
        counts = loaded.groupBy(*loaded.columns).count().agg(F.coalesce(F.sum("count"), F.lit(0)).alias("loaded"), F.count("*").alias("distinct_loaded"))
        reports.append(counts.select(F.lit(source).alias("source"), "loaded", "distinct_loaded"))
    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].unionByName(union(frames[1:]))
    bad = save(union(rejected), f"{out_dir}/quarantine").groupBy("source").agg(F.count("*").alias("quarantined"))
    report = union(reports).join(bad, "source", "left").withColumn("quarantined", F.coalesce("quarantined", F.lit(0)))
    return cut_lineage(report.select("source", (F.col("loaded") + F.col("quarantined")).alias("lines"), "loaded", "distinct_loaded", "quarantined"))
