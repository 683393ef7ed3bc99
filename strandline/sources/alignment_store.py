"""Coordinate-sorted Parquet store of alignment records, partitioned by batch and sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strandline.operators.alignments import order_keys
from strandline.operators.common import batch_contig_grid, bounded_broadcast
from strandline.sources.tables import SCHEMAS


def write_sorted_alignments(aligned: DataFrame, contigs: DataFrame, root: str,
                            partitions: int | None = None) -> None:
    """Store records under root/batch=B/sample=S in (contig order, position) order, unplaced last.

    Range partitioning on (batch, sample, contig order, pos) gives each task one
    slice of the order, so part files concatenate in name order and Parquet
    min/max statistics on ``pos`` let region lookups skip row groups.
    """
    n = partitions or aligned.sparkSession.sparkContext.defaultParallelism
    keyed = order_keys(aligned, contigs)
    ordered = (keyed.repartitionByRange(n, "batch", "sample", "ord_idx", "ord_pos")
               .sortWithinPartitions("batch", "sample", "ord_idx", "ord_pos"))
    cols = [c for c in aligned.columns] + ["ord_idx", "ord_pos"]
    ordered.select(*cols).write.partitionBy("batch", "sample").parquet(root)


def read_sorted_alignments(spark: SparkSession, root: str) -> DataFrame:
    """The stored records; sample and batch names stay text even if they look like numbers."""
    schema = SCHEMAS["aligned_reads"]
    return spark.read.schema(T.StructType([*schema, T.StructField("ord_idx", T.IntegerType()),
                                           T.StructField("ord_pos", T.LongType())])).parquet(root)


def sam_lines(aligned: DataFrame, contigs: DataFrame) -> DataFrame:
    """SAM lines of every batch and sample, with the keys that order them: header, records by coordinate, the rest."""
    samples = aligned.select("batch", "sample").distinct()

    def tagged(kind: str, **fields: str):
        return F.concat_ws("\t", F.lit(kind), *(F.concat(F.lit(f"{tag}:"), F.col(c).cast("string")) for tag, c in fields.items()))

    def header(rows: DataFrame, part: int, order, line) -> DataFrame:
        return rows.select("batch", "sample", F.lit(part).alias("part"), order.cast("long").alias("idx"),
                           F.lit(0).cast("long").alias("at"), line.alias("line"))

    groups = aligned.where("rg_id is not null").select("batch", "sample", "rg_id", "rg_lb", "rg_pl", "rg_sm", "rg_pu").distinct()
    text = lambda c: F.coalesce(F.col(c), F.lit("*"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("string")
    mate = F.when(F.col("mate_contig") == F.col("contig"), F.lit("=")).otherwise(text("mate_contig"))
    record = F.concat_ws(
        "\t", text("qname"), number("flag"), text("contig"), number("pos"), number("mapq"), text("cigar"), mate, number("mate_pos"),
        number("tlen"), text("seq"), text("qual"), F.concat(F.lit("NM:i:"), F.col("nm").cast("string")), F.concat(F.lit("RG:Z:"), "rg_id"))
    placed = aligned.join(bounded_broadcast(contigs.select("contig", "contig_idx")), "contig", "left")
    records = placed.select("batch", "sample", F.lit(3).alias("part"), F.coalesce("contig_idx", F.lit(2 ** 31 - 1)).cast("long").alias("idx"),
                            F.coalesce("pos", F.lit(0)).cast("long").alias("at"), record.alias("line"))
    return (header(samples, 0, F.lit(0), F.lit("@HD\tVN:1.6\tSO:coordinate"))
            .unionByName(header(batch_contig_grid(samples, contigs), 1, F.col("contig_idx"), tagged("@SQ", SN="contig", LN="length")))
            .unionByName(header(groups, 2, F.lit(0), tagged("@RG", ID="rg_id", LB="rg_lb", PL="rg_pl", SM="rg_sm", PU="rg_pu")))
            .unionByName(records))


def write_sam(aligned: DataFrame, contigs: DataFrame, root: str) -> None:
    """Write one SAM text file per batch and sample, root/batch=B/sample=S/part-*.txt, header first.

    A sample's lines meet in one task, which sorts on disk where memory is short and streams them out.
    """
    lines = sam_lines(aligned, contigs).repartition("batch", "sample").sortWithinPartitions("batch", "sample", "part", "idx", "at", "line")
    lines.select("batch", "sample", "line").write.partitionBy("batch", "sample").text(root)
