"""A hash tree over the rows of a dataset, and a short proof for every row.

Rows are leaves.  Within each group (say, a source) every three consecutive nodes become
one, level by level, until one node is left; the groups' last nodes grow into one root in
the same way.  Whoever holds the root can check a single row from its proof: the digests
that stand beside its path.

A row's place in its group, written in base 3, says where it hangs.  Blocks of at most
3**7 leaves are rolled up by grouping away one digit after the other, each time nesting the
children's structs in their parent, so a block ends as one row from which a transform and
an explode give all its proofs.  Blocks are the leaves of the next round, which has 2,187
times fewer rows; a block learns its own path from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strandline.session import stage_table

ARITY = 3
BLOCK_LEVELS = 7
NO_STEPS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in order, each as its byte count, a colon and its text, or a dash if null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def meet(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Inner join on the columns, in which null equals null; they are kept once."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in columns})
    equal = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in columns))
    return left.join(renamed, equal).drop(*(f"_right_{c}" for c in columns))


def numbered(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its group, from 0, and the group's ``size``.

    Rows are range-sorted over the whole table and written.  A group that spans several files
    is joined up by the row counts of its files, so no task holds a group.
    """
    by = [*groups, *order]
    placed = stage_table(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                         .withColumn("_file", F.spark_partition_id())
                         .withColumn("_at", F.monotonically_increasing_id()), "numbered-rows")
    runs = placed.groupBy(*groups, "_file").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    whole = W.partitionBy(*groups)
    runs = (runs.withColumn("_before", F.sum("_n").over(whole.orderBy("_file")) - F.col("_n"))
            .withColumn("size", F.sum("_n").over(whole)))
    return meet(placed, runs, [*groups, "_file"]).select(
        *rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "size")


def roll_up(nodes: DataFrame, groups: list[str]) -> DataFrame:
    """One row per block of ``nodes`` (groups, place, size, node): the block's tree as nested structs in ``node``.

    All groupings share the partitioning by block, so rows move once.
    """
    digits = [f"_digit{i}" for i in range(BLOCK_LEVELS)]
    rows = nodes.select(
        *groups, "size", F.floor(F.col("place") / ARITY ** BLOCK_LEVELS).alias("block"), "node",
        *(F.pmod(F.floor(F.col("place") / ARITY ** i), F.lit(ARITY)).cast("int").alias(d) for i, d in enumerate(digits)),
    ).repartition(*groups, "block")
    for level, digit in enumerate(digits):
        kids = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "node")))
        rows = rows.groupBy(*groups, "size", "block", *digits[level + 1:]).agg(kids.alias("kids"))
        # A tree that is complete already only passes its top on.
        joined = F.when(F.col("size") > ARITY ** level, F.sha2(F.array_join("kids.node.digest", ""), 256)).otherwise(
            F.col("kids")[0]["node"]["digest"])
        rows = rows.withColumn("node", F.struct(joined.alias("digest"), "kids")).drop("kids")
    return rows


def unfold(node: Column, size: Column, above: Column, level: int) -> Column:
    """All leaves under a block's ``node``, each with the steps from it up to the root."""
    digests = node["kids"]["node"]["digest"]

    def descend(kid: Column, at: Column) -> Column:
        step = F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
                        F.array_join(F.slice(digests, at + 2, F.lit(ARITY)), "").alias("after"))
        path = F.when(size > ARITY ** level, F.concat(F.array(step), above)).otherwise(above)
        if level == 0:
            return F.array(F.struct(kid["node"].alias("leaf"), path.alias("path")))
        return unfold(kid["node"], size, path, level - 1)

    return F.flatten(F.transform(node["kids"], descend))


def grow(nodes: DataFrame, groups: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """Stored block tables from the leaves upwards, and the last node of every group as ``digest``."""
    tables = []
    while True:
        blocks = stage_table(roll_up(nodes, groups), "tree-blocks")
        tables.append(blocks)
        nodes = blocks.select(*groups, F.col("block").alias("place"),
                              F.ceil(F.col("size") / ARITY ** BLOCK_LEVELS).alias("size"),
                              F.struct("node.digest", "block").alias("node"))
        if nodes.where("size > 1").isEmpty():
            return tables, nodes.select(*groups, "node.digest")


def trace(tables: list[DataFrame], tops: DataFrame, groups: list[str]) -> DataFrame:
    """Every leaf with its ``path`` to the root; ``tops`` holds each group's own path, and more columns to pass on."""
    more = [c for c in tops.columns if c not in (*groups, "path")]
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(tables):
        found = (meet(blocks, above, [*groups, "block"])
                 .select(*groups, *more, F.explode(
                     unfold(F.col("node"), F.col("size"), F.col("path"), BLOCK_LEVELS - 1)).alias("found"))
                 .select(*groups, *more, "found.leaf", "found.path"))
        if blocks is not tables[0]:
            # The leaves of an upper table are the blocks of the one below.
            above = found.withColumn("block", F.col("leaf.block")).drop("leaf")
    return found


def manifest(rows: DataFrame, group: Column, order: Column, digest: Column, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with its ``leaf`` digest, ``subroot``, ``root`` and ``path``.

    ``path`` lists, from the leaf up, the digests that stand ``before`` and ``after`` it in each
    run, each list joined to one text.  Leaves ascend by ``order`` and groups by code point, null
    first in both.  Rows that tie are ordered by their digest, so equal rows are neighbours with
    equal leaves and the root never depends on how rows were read.  Null and empty values have
    different digests; an empty table has no rows and no root.
    """
    nodes = rows.select(group.alias("group"), F.struct(order.alias("order"), digest.alias("digest"),
                                                       F.struct(*keep).alias("row")).alias("node"))
    tables, subroots = grow(numbered(nodes, ["group"], ["node.order", "node.digest"]), ["group"])
    heads = subroots.select(F.struct("digest", F.col("group").alias("row")).alias("node"))
    trunk, root = grow(numbered(heads, [], ["node.row"]), [])
    tops = trace(trunk, root.select(F.col("digest").alias("root"), F.array().cast(NO_STEPS).alias("path")), [])
    tops = tops.select(F.col("leaf.row").alias("group"), F.col("leaf.digest").alias("subroot"), "root", "path")
    return trace(tables, tops, ["group"]).select("leaf.row.*", F.col("leaf.digest").alias("leaf"), "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; a lone leaf is its own root."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests in a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)
