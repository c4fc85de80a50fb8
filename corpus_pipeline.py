"""From raw documents to packed training sequences.

Five stages, each written to a table that the next one reads: documents in a language that can be
identified, without boilerplate lines, one of each group of near copies, without benchmark passages,
packed into sequences.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.benchmark_overlap import remove_overlap
from marquee.llm.language import keep_identified
from marquee.llm.line_spread import remove_boilerplate
from marquee.llm.near_duplicates import keep_one_of_each
from marquee.llm.packing import pack_documents
from marquee.session import scratch_path


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without an identifiable language."""
    return keep_identified(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sites repeat."""
    return remove_boilerplate(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in the benchmark."""
    return remove_overlap(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identified),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_copies),
    ("benchmark decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the tables between them lie under the checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
