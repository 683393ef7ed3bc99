"""FASTQ text sink and source: four-line records, gzip-compressed, one folder per mate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators.common import bounded_broadcast
from strandline.operators.read_qc import PAIR_KEY, pairs_as_records


def write_fastq(pairs: DataFrame, root: str, partitions: int | None = None) -> None:
    """Write pairs as gzip FASTQ under root/batch=B/sample=S/mate=M/part-*.

    Pairs are range-partitioned by (batch, sample, read_idx) before the mates
    are split, so part file k of mate 1 and part file k of mate 2 hold the same
    pairs in the same read_idx order; a large sample spreads over many tasks.
    """
    n = partitions or pairs.sparkSession.sparkContext.defaultParallelism
    ranged = pairs.repartitionByRange(n, *PAIR_KEY)
    recs = pairs_as_records(ranged)
    lines = (recs.sortWithinPartitions("batch", "sample", "mate", "read_idx")
             .select("batch", "sample", "mate",
                     F.concat_ws("\n", F.concat(F.lit("@"), "name"), "seq", F.lit("+"), "qual")
                     .alias("value")))
    (lines.write.option("compression", "gzip")
     .partitionBy("batch", "sample", "mate").text(root))


def read_fastq(spark: SparkSession, root: str) -> DataFrame:
    """Records of FASTQ files written by :func:`write_fastq`, with their file and ordinal.

    A gzip file is never split, so its lines arrive in order inside one task;
    the line number is the row id minus the first id seen for that file.
    """
    lines = (spark.read.schema("value string, batch string, sample string, mate int").text(root)
             .withColumn("file", F.input_file_name())
             .withColumn("_id", F.monotonically_increasing_id()))
    first = lines.groupBy("file").agg(F.min("_id").alias("_first"))
    numbered = lines.join(bounded_broadcast(first), "file").withColumn("_line", F.col("_id") - F.col("_first"))
    recs = numbered.groupBy("batch", "sample", "mate", "file",
                            (F.col("_line") / 4).cast("long").alias("ordinal")).agg(
        *[F.max(F.when(F.col("_line") % 4 == i, F.col("value"))).alias(n)
          for i, n in ((0, "header"), (1, "seq"), (2, "plus"), (3, "qual"))])
    return recs.select("batch", "sample", "mate", "file", "ordinal",
                       F.substring("header", 2, 1 << 30).alias("name"), "seq", "qual")
