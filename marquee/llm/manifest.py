"""Merkle manifest of a dataset: one root hash, and for every row the proof that it belongs to it.

Rows are leaves, in order within their group; every ``FANOUT`` consecutive nodes hash to their
parent until one is left, and the groups' roots are joined the same way.  Builders work on aligned
blocks of leaves and append nodes to a log as they are completed, children before parents.  The
place of a node in such a log follows from the sizes of the subtrees before it, so the siblings that
prove a leaf are read by address.  Blocks have a fixed size; their roots are the leaves of the next
pass, so no task ever holds a large tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage, parallelism

FANOUT = 3
#: Levels that one block covers; it has ``FANOUT`` to that power leaves.
BLOCK_LEVELS = 6
BLOCK = FANOUT**BLOCK_LEVELS
#: Length of a digest in a log.
WIDTH = 64
#: Stands for the node itself among its siblings in a proof.
NODE = "*"


#: What a block's row holds.
SCHEMA = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("n", pa.int64()), ("held", pa.int64()), ("levels", pa.int64()), ("log", pa.string()), ("root", pa.string())])


def digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def row_hash(*values: Column) -> Column:
    """Hash of a row: every value as its length in bytes, a colon and its text, null as a dash."""
    part = lambda text: F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*(part(v.cast("string")) for v in values)), 256)


def levels_of(leaves: int) -> int:
    """Levels above ``leaves`` leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def append_nodes(leaves: list[str], levels: int) -> str:
    """The log of a tree: all its nodes in order of completion; the last one is the root."""
    log, open_runs = [], [[] for _ in range(levels + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        open_runs[level].append(node)
        if level < levels and len(open_runs[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        complete(digest("".join(run)), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(levels):
        if open_runs[level]:
            close(level)
    return "".join(log)


def position(level: int, at: int, leaves: int, levels: int) -> int:
    """Place in the log of node ``at`` of a level, in a tree of ``leaves`` leaves.

    Before it come all nodes over the leaves up to its last one, on its own level and below, and
    the nodes above that are complete with the leaves before it.
    """
    end = min((at + 1) * FANOUT**level, leaves)
    below = sum(-(-end // FANOUT**k) for k in range(level + 1))
    above = sum(at // FANOUT**k for k in range(1, levels - level + 1))
    return below + above - 1


def block_steps(log: str, leaves: int, levels: int) -> list[list[str]]:
    """For each level, the step of every node: its run of siblings, read from the log by address, a star for the node."""
    out, count = [], leaves
    for level in range(levels):
        nodes = [log[WIDTH * p : WIDTH * (p + 1)] for p in (position(level, i, leaves, levels) for i in range(count))]
        firsts = (i - i % FANOUT for i in range(count))
        out.append(["".join([*nodes[a:i], NODE, *nodes[i + 1 : a + FANOUT]]) for i, a in enumerate(firsts)])
        count = -(-count // FANOUT)
    return out


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the steps above it."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(NODE), node), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds ``at``, the place of each leaf in its group (``tree``) by ``order`` and digest, and ``n``, the group's leaves.

    Rows are range-partitioned, so a group of any size spreads over tasks; what is joined back has
    one row for each group in each partition.
    """
    by = ["tree", "order", "leaf"]
    ordered = leaves.repartitionByRange(parallelism(leaves.sparkSession), *by).sortWithinPartitions(*by)
    rows = cut_lineage(ordered.withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    starts = rows.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    group = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_size").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = cut_lineage(starts.withColumns({"_before": before, "n": F.sum("_size").over(group)}))
    placed = rows.join(starts, ["tree", "_part"]).withColumn("at", F.col("_before") + F.col("_at") - F.col("_first"))
    return placed.select(*leaves.columns, "at", "n")


def _build(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of ``nodes``: its log, root and number of leaves, and ``n``, the blocks of its tree."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table, whole = table.sort_by("at"), table["n"][0].as_py()
        levels = BLOCK_LEVELS if whole > BLOCK else levels_of(whole)
        log = append_nodes(table["leaf"].to_pylist(), levels)
        row = [*(k.as_py() for k in key), -(-whole // BLOCK), table.num_rows, levels, log, log[-WIDTH:]]
        return pa.table({name: [value] for name, value in zip(("tree", "block", "n", "held", "levels", "log", "root"), row)}, schema=SCHEMA)

    blocks = nodes.select("tree", F.floor(F.col("at") / BLOCK).alias("block"), "at", "n", "leaf")
    return blocks.groupBy("tree", "block").applyInArrow(run, "tree string, block long, n long, held long, levels long, log string, root string")


def _passes(nodes: DataFrame) -> list[DataFrame]:
    """The blocks over ``nodes``, then those over their roots, until every tree has a single block."""
    passes = [cut_lineage(_build(nodes))]
    while not (several := passes[-1].where("n > 1")).isEmpty():
        passes.append(cut_lineage(_build(several.select("tree", F.col("block").alias("at"), "n", F.col("root").alias("leaf")))))
    return passes


def _extract(nodes: DataFrame, blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Adds ``path`` to ``nodes`` (``tree``, ``at``): the steps within their block, then those above it."""

    def run(rows: pa.Table, block: pa.Table) -> pa.Table:
        log, held, levels, path = (block[c][0].as_py() for c in ("log", "held", "levels", "path"))
        steps = block_steps(log, held, levels)
        first = rows["_block"][0].as_py() * BLOCK if rows.num_rows else 0
        places = [at - first for at in rows["at"].to_pylist()]
        found = [[*(level[i // FANOUT**k] for k, level in enumerate(steps)), *path] for i in places]
        return rows.drop_columns("_block").append_column("path", pa.array(found, pa.list_(pa.string())))

    whole = blocks.join(above, ["tree", "block"]).withColumnRenamed("block", "_block")
    rows = nodes.withColumn("_block", F.floor(F.col("at") / BLOCK))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", path array<string>"
    return rows.groupBy("tree", "_block").cogroup(whole.groupBy("tree", "_block")).applyInArrow(run, schema)


def _with_paths(nodes: DataFrame, passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Adds to ``nodes`` the steps up to their tree's root and on from there (``tops``: ``tree``, ``path``)."""
    above = None
    for at in reversed(range(len(passes))):
        ends = passes[at].where("n = 1").select("tree", "block").join(tops, "tree")
        if above is not None:
            inner = passes[at].where("n > 1").select("tree", F.col("block").alias("at"))
            ends = ends.unionByName(_extract(inner, passes[at + 1], above).withColumnRenamed("at", "block"))
        above = cut_lineage(ends)
    return _extract(nodes, passes[0], above)


def verify_rows(docs: DataFrame, columns: list[str], received: dict[str, str] | None = None, key: str = "doc_id", group: str = "source") -> DataFrame:
    """Prove every row of ``docs`` against the root of all, and check what a copy of it delivered.

    A row's leaf is the hash of ``columns``.  The rows of a ``group`` (null is one, too) are leaves
    by ascending ``key``, rows with equal keys by their hash; the groups' roots follow each other by
    name, null first.  ``received`` names for some columns others that hold the copy's values.

    Returns ``key``, ``leaf``, ``subroot`` (of the group), ``root``, ``path`` (for each level the
    siblings' hashes, ``*`` in place of the node itself), ``folded_root`` (what the copy's row and
    the path give) and ``verified`` (it is the root), one row per input row.
    """
    taken = [(received or {}).get(c, c) for c in columns]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(name.alias("tree"), F.col(key).alias("order"), row_hash(*map(F.col, columns)).alias("leaf"), row_hash(*map(F.col, taken)).alias("copy"))
    nodes = _numbered(leaves)
    passes = _passes(nodes)
    ends = passes[0].where("n = 1")
    for later in passes[1:]:
        ends = ends.unionByName(later.where("n = 1"))
    groups = cut_lineage(_numbered(ends.select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("root").alias("leaf"))))
    upper = _passes(groups)
    start = upper[-1].select("tree", F.array().cast("array<string>").alias("path"))
    tops = cut_lineage(_with_paths(groups.drop("n"), upper, start).select(F.col("order").alias("tree"), F.col("leaf").alias("subroot"), "path"))
    proved = _with_paths(nodes.drop("n"), passes, tops.select("tree", "path")).join(tops.select("tree", "subroot"), "tree")
    root = upper[-1].select("root").scalar()
    result = proved.select(F.col("order").alias(key), "leaf", "subroot", root.alias("root"), "path", fold(F.col("copy"), F.col("path")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
