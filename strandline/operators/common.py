"""Helpers shared across operator modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reference tables such as the contig index or the wanted-contig list are
# broadcast only after their row count has been checked against this bound.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, else leave the join to the planner.

    Used only for reference tables (contigs, wanted lists) whose size does not
    grow with the cohort; the count is one cheap job over a tiny table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def windows_of(length: Column, window: int) -> Column:
    """sequence(0, last window index) for a contig of ``length`` bases."""
    return F.sequence(F.lit(0), ((length - 1) / F.lit(window)).cast("int"))


def batch_contig_grid(batches: DataFrame, contigs: DataFrame) -> DataFrame:
    """Every row of ``batches`` once per index contig, built as an equi-join on contig_idx.

    Each batch row fans out over the index's contig_idx range (a scalar
    subquery), then meets the contig index on that key; no Cartesian product.
    """
    lo = contigs.select(F.min("contig_idx")).scalar()
    hi = contigs.select(F.max("contig_idx")).scalar()
    fanned = batches.select("*", F.explode(F.sequence(lo, hi)).alias("contig_idx"))
    return fanned.join(bounded_broadcast(contigs.select("contig", "contig_idx", "length")),
                       "contig_idx")


def cluster_spans(df: DataFrame, keys: list, start: str, end: str, order: list,
                  bin_size: int = 1_000_000) -> DataFrame:
    """Adds ``cluster``: equal for spans [start, end] that overlap, directly or through others.

    Spans are binned by start.  Inside a bin a window (bounded by the bin)
    finds where a span starts past everything before it; the reach of earlier
    bins comes in from a running maximum over the small per-bin table, and
    spans that continue an earlier bin's last cluster take its label from a
    second running pass over that table.  The label is struct(bin, n).
    """
    from pyspark.sql.window import Window

    b = ((F.col(start) - 1) / bin_size).cast("long")
    x = df.withColumn("_bin", b)
    bins = x.groupBy(*keys, "_bin").agg(F.max(end).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_bin")
    bins = bins.withColumn("_carry", F.max("_bmax").over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    x = x.join(bins.select(*keys, "_bin", "_carry"), keys + ["_bin"])
    w = Window.partitionBy(*keys, "_bin").orderBy(start, end, *order)
    before = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    reach = F.greatest(before, F.col("_carry"))
    x = x.withColumn("_new", (reach.isNull() | (F.col(start) > reach)).cast("int"))
    x = x.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = x.groupBy(*keys, "_bin").agg(F.max("_local").alias("_n"))
    own = F.when(F.col("_n") > 0, F.struct(F.col("_bin").alias("bin"), F.col("_n").alias("n")))
    last = last.withColumn("_inherit", F.last(own, ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, -1)))
    x = x.join(last.select(*keys, "_bin", "_inherit"), keys + ["_bin"])
    label = F.when(F.col("_local") > 0, F.struct(F.col("_bin").alias("bin"), F.col("_local").alias("n"))) \
        .otherwise(F.col("_inherit"))
    return x.withColumn("cluster", label).drop("_bin", "_carry", "_new", "_local", "_inherit")
