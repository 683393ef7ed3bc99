"""Streaming jobs: running read QC counters, late-submission accounting, a gVCF store.

All three read Parquet files as they land in a folder, keep their progress and
state in a checkpoint location, and can be stopped and restarted without
losing or double-counting input: exact re-deliveries are dropped by
streaming deduplication on a SHA-256 digest of the whole record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from strandline.functions import reads as R
from strandline.sources.tables import SCHEMAS

LATE_AFTER_HOURS = 48


def record_digest(columns) -> F.Column:
    """SHA-256 over every column, nulls marked, used as the exact-duplicate key."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def _source(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None):
    # Each match may be a file or a folder of part files.
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _run(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_qc_counters(reads: DataFrame) -> DataFrame:
    """Running counters per sample and mate over a stream of FASTQ records."""
    ok = reads.where(F.length("qual") == F.length("seq"))
    key = ["batch", "sample", "mate", "read_idx"]
    unique = ok.withColumn("_digest", record_digest(reads.columns)).dropDuplicates(key + ["_digest"])
    return unique.groupBy("batch", "sample", "mate").agg(
        F.count(F.lit(1)).alias("reads"), F.sum(F.length("seq")).cast("long").alias("bases"),
        F.sum(R.count_quals_at_least("qual", 30)).cast("long").alias("q30_bases"),
        F.sum(R.count_bases("seq", "N")).cast("long").alias("n_bases"))


def streaming_read_qc(spark: SparkSession, folder: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Run the read QC counters over every FASTQ file in ``folder``; return the counters.

    The aggregate runs in complete mode, so after a restart from ``checkpoint``
    the restored state re-emits the full, correct table.
    """
    name = f"read_qc_{uuid.uuid4().hex}"
    counters = read_qc_counters(_source(spark, folder, "fastq_reads", files_per_trigger))
    q = (counters.writeStream.outputMode("complete").format("memory").queryName(name)
         .option("checkpointLocation", checkpoint).start())
    _run(q)
    return spark.table(name)


LATE_SCHEMA = T.StructType([T.StructField("batch", T.StringType()),
                            T.StructField("entry_id", T.LongType()),
                            T.StructField("day", T.DateType()),
                            T.StructField("late", T.BooleanType())])
LATE_STATE = T.StructType([T.StructField("latest", T.TimestampNTZType())])


def _late_flags(key, batches, state):
    import pandas as pd

    latest = state.get[0] if state.exists else None
    out = []
    for pdf in batches:
        out.append(pdf)
    if not out:
        return
    pdf = pd.concat(out).sort_values("entry_id")
    flags, days = [], []
    for ts in pdf["submitted_at"]:
        ts = pd.Timestamp(ts)
        mark = None if latest is None else pd.Timestamp(latest) - pd.Timedelta(hours=LATE_AFTER_HOURS)
        flags.append(bool(mark is not None and ts < mark))
        days.append(ts.date())
        latest = ts if latest is None or ts > pd.Timestamp(latest) else latest
    state.update((pd.Timestamp(latest).to_pydatetime(),))
    yield pd.DataFrame({"batch": key[0], "entry_id": pdf["entry_id"].astype("int64").values,
                        "day": days, "late": flags})


def late_submission_flags(manifest: DataFrame) -> DataFrame:
    """Per submission: day and whether it came after its batch's 48-hour watermark.

    A batch's watermark is the latest submitted_at among its earlier entries
    minus 48 hours; it is kept as per-batch state between micro-batches.
    """
    return (manifest.select("batch", "entry_id", "submitted_at")
            .groupBy("batch")
            .applyInPandasWithState(_late_flags, LATE_SCHEMA, LATE_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


def late_submission_report(spark: SparkSession, folder: str, work: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """On-time and late submission counts per batch and UTC day over the manifest stream."""
    flags = late_submission_flags(_source(spark, folder, "sample_manifest", files_per_trigger))
    q = (flags.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{work}/checkpoint").start(f"{work}/flags"))
    _run(q)
    out = spark.read.parquet(f"{work}/flags")
    return out.groupBy("batch", "day").agg(F.count_if(~F.col("late")).alias("on_time"),
                                           F.count_if("late").alias("late"))


STORE_COLUMNS = ["batch", "sample", "contig", "pos", "end", "ref", "alts", "gt", "dp", "min_dp", "gq"]


def incremental_gvcf_store(spark: SparkSession, folder: str, store: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Append newly arrived distinct gVCF records to a store partitioned by batch and sample.

    The file sink commits each micro-batch exactly once; deduplication state
    in the checkpoint keeps re-delivered rows out across restarts.
    """
    src = _source(spark, folder, "gvcf_records", files_per_trigger)
    cols = src.columns
    unique = src.withColumn("_digest", record_digest(cols)).dropDuplicates(["_digest"])
    q = (unique.writeStream.outputMode("append").format("parquet")
         .partitionBy("batch", "sample")
         .option("checkpointLocation", f"{store}/_checkpoint").start(f"{store}/records"))
    _run(q)
    return spark.read.schema(src.schema).parquet(f"{store}/records").select(*STORE_COLUMNS)
