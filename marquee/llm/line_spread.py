"""Cross-site boilerplate: lines that stand on many sites, found with HyperLogLog sketches.

One sketch per line collects the sites it occurs on; sketches merge by aggregation, so a line that
every page repeats costs one small sketch per task.  Lines whose estimate is close to the threshold
are counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import any_columns
from marquee.llm.skew import join_evenly
from marquee.session import cut_lineage

SKETCH_BITS = 9
#: Three standard errors of such a sketch; estimates this close to the threshold are checked.
MARGIN = 0.15


def _line_hash(line: Column) -> Column:
    """Hash of a line without outer white space; null if nothing is left."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def spread_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """Lines that stand on at least ``least_sites`` different sites.

    ``lines`` has one row for each ``line`` of a document (``_row``) and its ``site``.  Returns
    ``line``, ``_n`` (its rows) and ``_home`` (its smallest ``_row``).
    """
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    about = lines.groupBy("line").agg(sites.alias("_sites"), F.count("*").alias("_n"), F.min("_row").alias("_home"))
    about = cut_lineage(about.where(F.col("_sites") >= least_sites * (1 - MARGIN)))
    is_close = F.col("_sites") <= least_sites * (1 + MARGIN)
    close = about.where(is_close).select("line", "_n")
    pairs = join_evenly(lines, close, "line", "_n", "_row").select("line", "site").distinct()
    exact = pairs.groupBy("line").agg(F.count("site").alias("_exact")).where(F.col("_exact") >= least_sites).select("line")
    found = about.where(~is_close).unionByName(about.where(is_close).join(exact, "line", "left_semi"))
    return cut_lineage(found.select("line", "_n", "_home"))


@any_columns("text", "site", "key")
def remove_boilerplate(docs: DataFrame, least_sites: int = 8, text: str = "text", site: str = "source", key: str = "doc_id") -> DataFrame:
    """The documents without lines that stand on ``least_sites`` or more sites; other columns unchanged.

    Each such line stays in one of its documents, picked by hash, so nothing vanishes from the
    corpus and a page copied to many sites survives once, however many copies one site has.
    Documents left without any text go; texts that were null or blank before stay as they are.
    Blank lines and lines of unknown sites never count.  Documents are told apart by ``key``; rows
    that repeat with the same key, text and site are treated alike.
    """
    rows = docs.withColumn("_row", F.xxhash64(F.col(key), F.col(site), F.col(text)))
    lines = rows.select("_row", F.col(site).alias("site"), F.explode(F.array_distinct(F.transform(F.split(text, "\n"), _line_hash))).alias("line"))
    lines = cut_lineage(lines.where("line is not null"))
    common = join_evenly(lines.select("_row", "line"), spread_lines(lines, least_sites), "line", "_n", "_row")
    surplus = common.where("_row <> _home").groupBy("_row").agg(F.collect_set("line").alias("_surplus"))
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.array_contains("_surplus", _line_hash(x)), F.lit(False)))
    left = F.when(F.col("_surplus").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    cleaned = rows.join(surplus, "_row", "left").withColumn(text, left)
    return cleaned.where(F.col("_surplus").isNull() | F.col(text).rlike(r"\S")).select(*docs.columns)
