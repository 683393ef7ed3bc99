"""Explicit schemas and loaders for the cohort tables stored as Parquet.

Every table is read with its declared schema, so a drifting file fails fast
instead of being silently re-typed.  Column pruning and filters are pushed
into the Parquet scan by Catalyst as long as callers select what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "contig_index": _schema(("contig", S), ("contig_idx", I), ("length", L),
                            ("byte_offset", L), ("line_bases", I), ("line_bytes", I)),
    "contig_wanted": _schema(("line_no", I), ("contig", S)),
    "genome_tiles": _schema(("contig", S), ("start", L), ("seq", S)),
    "sample_manifest": _schema(("entry_id", L), ("batch", S), ("sample", S), ("stage", S),
                               ("path1", S), ("path2", S), ("submitted_at", T.TimestampNTZType()),
                               ("library", S), ("chemistry", S)),
    "fastq_reads": _schema(("sample", S), ("batch", S), ("mate", I), ("read_idx", L),
                           ("name", S), ("seq", S), ("qual", S)),
    "aligned_reads": _schema(("sample", S), ("batch", S), ("qname", S), ("flag", I),
                             ("contig", S), ("pos", L), ("mapq", I), ("cigar", S),
                             ("mate_contig", S), ("mate_pos", L), ("tlen", L),
                             ("seq", S), ("qual", S), ("nm", I), ("rg_id", S), ("rg_lb", S),
                             ("rg_pl", S), ("rg_sm", S), ("rg_pu", S)),
    "gvcf_records": _schema(("sample", S), ("batch", S), ("contig", S), ("pos", L), ("end", L),
                            ("ref", S), ("alts", S), ("qual", D), ("gt", S), ("phased", B),
                            ("dp", I), ("min_dp", I), ("ad", S), ("gq", I), ("pl", S)),
    "cohort_sites": _schema(("contig", S), ("pos", L), ("batch", S), ("vid", S), ("ref", S),
                            ("alts", S), ("qual", D), ("filter", S), ("dp", I)),
    "cohort_calls": _schema(("contig", S), ("pos", L), ("batch", S), ("ref", S), ("alts", S),
                            ("sample", S), ("gt", S), ("phased", B), ("dp", I), ("ad", S),
                            ("gq", I), ("pl", S), ("no_call_reason", S)),
}

# Key of one cohort record within a batch's joint-called file.
RECORD_KEY = ["batch", "contig", "pos", "ref", "alts"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def contig_index(spark, root):
    return load(spark, root, "contig_index")


def contig_wanted(spark, root):
    return load(spark, root, "contig_wanted")


def genome_tiles(spark, root):
    return load(spark, root, "genome_tiles")


def sample_manifest(spark, root):
    return load(spark, root, "sample_manifest")


def fastq_reads(spark, root):
    return load(spark, root, "fastq_reads")


def aligned_reads(spark, root):
    return load(spark, root, "aligned_reads")


def deep_alignments(spark, root):
    """Alignments of a few deeply sequenced samples, in the columns of aligned_reads."""
    return spark.read.schema(SCHEMAS["aligned_reads"]).parquet(table_path(root, "deep_alignments"))


def gvcf_records(spark, root):
    return load(spark, root, "gvcf_records")


def cohort_sites(spark, root):
    return load(spark, root, "cohort_sites")


def cohort_calls(spark, root):
    return load(spark, root, "cohort_calls")
