"""Alignment records: hygiene, read groups, coordinate order, duplicates, region lookup.

Coordinate-ordered work is split by genome bin: within a bin Spark windows are
bounded by the bin size, and the bins are stitched by a second, much smaller
pass.  No window spans a whole sample or contig.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strandline.functions import cigar as C
from strandline.functions import reads as R
from strandline.operators.common import bounded_broadcast
from strandline.session import tasks_for

QNAME_KEY = ["batch", "sample", "qname"]
#: Records that one task should get where they travel whole.
TASK_RECORDS = 50_000
ORDER_BIN = 1_000_000
PRIMARY_PLACED = C.FLAG_UNMAPPED | C.FLAG_SECONDARY | C.FLAG_SUPPLEMENTARY


def distinct_alignments(aligned: DataFrame) -> DataFrame:
    """Exact repeats removed; partitioned by (batch, sample, qname) for mate-level steps."""
    return aligned.repartition(*QNAME_KEY).dropDuplicates()


def is_placed(flag="flag") -> F.Column:
    return C.lacks_flags(C.FLAG_UNMAPPED, flag) & F.col("contig").isNotNull() & F.col("pos").isNotNull()


def counted_for_depth(df: DataFrame) -> DataFrame:
    """Primary placed records with a CIGAR (duplicates included)."""
    return df.where(C.lacks_flags(PRIMARY_PLACED) & F.col("contig").isNotNull()
                    & F.col("pos").isNotNull() & F.col("cigar").isNotNull())


def tag_read_group(aligned: DataFrame, platform: str | None = None) -> DataFrame:
    """Read group fields ID, LB, PL, SM and PU set to the sample name.

    The platform field also takes the sample name unless ``platform`` is given.
    """
    recs = distinct_alignments(aligned)
    s = F.col("sample")
    pl = s if platform is None else F.lit(platform)
    return recs.select("batch", "sample", "qname", "flag", s.alias("rg_id"), s.alias("rg_lb"),
                       pl.alias("rg_pl"), s.alias("rg_sm"), s.alias("rg_pu"))


def ingest_alignments(aligned: DataFrame, contigs: DataFrame) -> DataFrame:
    """Distinct records with reference ``end``, ``is_primary`` and a ``reason`` when invalid."""
    recs = distinct_alignments(aligned)
    known = bounded_broadcast(contigs.select("contig", F.lit(True).alias("_known")))
    r = recs.join(known, "contig", "left")
    placed = C.lacks_flags(C.FLAG_UNMAPPED)
    qlen = C.query_length("cigar")
    reason = (F.when(placed & (F.col("contig").isNull() | F.col("_known").isNull()), "unknown_contig")
              .when(placed & (F.col("pos").isNull() | (F.col("pos") < 1)), "bad_position")
              .when(placed & F.col("cigar").isNull(), "missing_cigar")
              .when(F.col("seq").isNotNull() & F.col("qual").isNotNull()
                    & (F.length("seq") != F.length("qual")), "qual_length_mismatch")
              .when(F.col("seq").isNotNull() & F.col("cigar").isNotNull()
                    & (qlen != F.length("seq")), "cigar_length_mismatch"))
    end = F.when(placed, F.col("pos") + C.ref_length("cigar") - 1)
    return r.withColumn("reason", reason).drop("_known").withColumn("end", end).withColumn(
        "is_primary", C.lacks_flags(C.FLAG_SECONDARY | C.FLAG_SUPPLEMENTARY))


def order_keys(recs: DataFrame, contigs: DataFrame) -> DataFrame:
    """Records with ``ord_idx`` (contig order; unplaced records after every contig) and ``ord_pos``."""
    idx = bounded_broadcast(contigs.select("contig", "contig_idx"))
    r = recs.join(idx, "contig", "left")
    unplaced = ~C.lacks_flags(C.FLAG_UNMAPPED) | F.col("contig").isNull() | F.col("pos").isNull()
    big = F.lit(2**31 - 1)
    return (r.withColumn("_unplaced", unplaced)
            .withColumn("ord_idx", F.when(unplaced, big)
                        .otherwise(F.coalesce(F.col("contig_idx"), big - 1)))
            .withColumn("ord_pos", F.when(unplaced, F.lit(0)).otherwise(F.col("pos"))))


def sort_alignments(aligned: DataFrame, contigs: DataFrame, bin_size: int = ORDER_BIN) -> DataFrame:
    """Rank of every record in its sample's coordinate order (ties and unplaced share a rank).

    rank = 1 + records in earlier genome bins (a running sum over the small
    per-bin count table) + records strictly before it within its bin.
    """
    r = order_keys(distinct_alignments(aligned), contigs).withColumn(
        "ord_bin", (F.col("ord_pos") / bin_size).cast("long"))
    bins = r.groupBy("batch", "sample", "ord_idx", "ord_bin").agg(F.count(F.lit(1)).alias("n"))
    wb = (Window.partitionBy("batch", "sample").orderBy("ord_idx", "ord_bin")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = bins.withColumn("before", F.coalesce(F.sum("n").over(wb), F.lit(0))).drop("n")
    wi = Window.partitionBy("batch", "sample", "ord_idx", "ord_bin").orderBy("ord_pos")
    ranked = r.withColumn("_r", F.rank().over(wi)).join(
        offsets, ["batch", "sample", "ord_idx", "ord_bin"])
    return ranked.select("batch", "sample", "qname", "flag", "contig", "pos",
                         (F.col("before") + F.col("_r")).cast("long").alias("rank"))


def five_prime_end(recs: DataFrame) -> DataFrame:
    """Adds ``end5`` = struct(contig, unclipped 5' position, strand) and ``score``."""
    rev = C.has_flag(C.FLAG_REVERSE)
    fwd_pos = F.col("pos") - C.leading_clip("cigar")
    rev_pos = F.col("pos") + C.ref_length("cigar") - 1 + C.trailing_clip("cigar")
    end5 = F.struct(F.col("contig").alias("contig"),
                    F.when(rev, rev_pos).otherwise(fwd_pos).alias("pos5"),
                    F.when(rev, F.lit("-")).otherwise(F.lit("+")).alias("strand"))
    score = F.coalesce(R.phred_sum("qual", 15), F.lit(0))
    return recs.withColumn("end5", end5).withColumn("score", score)


def mark_duplicates(aligned: DataFrame) -> DataFrame:
    """Every distinct record with ``duplicate``: all but the best pair (or lone read) per end set.

    Pairs group by batch, sample, library and their unordered 5' ends; the
    highest summed quality wins, ties to the smallest qname.  A lone placed
    mate is a duplicate when a pair shares its end, else lone reads with the
    same end keep only the best.  Records that are not primary and placed are
    never duplicates.
    """
    # Whole records are grouped and sorted; more of them make more tasks, not larger ones.
    tasks = tasks_for(aligned, TASK_RECORDS)
    recs = aligned.repartition(tasks, *QNAME_KEY).dropDuplicates()
    cols = recs.columns
    usable = (C.lacks_flags(PRIMARY_PLACED) & F.col("contig").isNotNull()
              & F.col("pos").isNotNull() & F.col("cigar").isNotNull())
    counted = five_prime_end(recs.where(usable)).withColumn(
        "library", F.coalesce("rg_lb", "sample"))
    # Records travel inside their name group, so no join back to the input is needed.
    by_name = counted.groupBy(*QNAME_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("library").alias("library"),
        F.min("end5").alias("e_lo"), F.max("end5").alias("e_hi"),
        F.sum("score").alias("score"), F.collect_list(F.struct(*cols)).alias("recs"))
    pairs = by_name.where(F.col("n") == 2)
    lone = by_name.where(F.col("n") == 1).withColumn("end", F.col("e_lo"))
    lib_key = ["batch", "sample", "library"]
    wp = Window.partitionBy(*lib_key, "e_lo", "e_hi").orderBy(F.col("score").desc(), "qname")
    pair_marks = pairs.repartition(tasks, *lib_key, "e_lo", "e_hi").select("recs", (F.row_number().over(wp) > 1).alias("duplicate"))
    pair_ends = (pairs.select(*lib_key, F.explode(F.array("e_lo", "e_hi")).alias("end"))
                 .distinct().withColumn("_paired_end", F.lit(True)))
    lone = lone.join(pair_ends, lib_key + ["end"], "left")
    wl = Window.partitionBy(*lib_key, "end").orderBy(F.col("score").desc(), "qname")
    lone_marks = lone.select("recs", (F.col("_paired_end").isNotNull()
                                      | (F.row_number().over(wl) > 1)).alias("duplicate"))
    # More than two primary placed records under one name: left unmarked.
    crowded = by_name.where(F.col("n") > 2).select("recs", F.lit(False).alias("duplicate"))
    grouped = (pair_marks.unionByName(lone_marks).unionByName(crowded)
               .select(F.explode("recs").alias("r"), "duplicate").select("r.*", "duplicate"))
    others = recs.where(~usable | usable.isNull()).withColumn("duplicate", F.lit(False))
    out = grouped.unionByName(others)
    return out.select("batch", "sample", "qname", "flag", "duplicate",
                      *[c for c in cols if c not in ("batch", "sample", "qname", "flag")])


def with_duplicate_flags(marked: DataFrame) -> DataFrame:
    """Alignment records whose 0x400 bit is set exactly on the marked duplicates."""
    cleared = F.col("flag").bitwiseAND(F.lit(~C.FLAG_DUPLICATE & 0xFFFF))
    return marked.withColumn("flag", F.when(F.col("duplicate"), cleared.bitwiseOR(
        F.lit(C.FLAG_DUPLICATE))).otherwise(cleared)).drop("duplicate")


def alignments_in_region(aligned: DataFrame, contig: str, start: int, end: int) -> DataFrame:
    """Placed records overlapping contig:start-end, with their reference end.

    ``contig`` and ``pos <= end`` reach the Parquet scan as pushed filters, so
    coordinate-sorted storage lets row groups outside the region be skipped.
    """
    hit = aligned.where((F.col("contig") == contig) & (F.col("pos") <= end)
                        & F.col("cigar").isNotNull() & C.lacks_flags(C.FLAG_UNMAPPED))
    rec_end = F.col("pos") + C.ref_length("cigar") - 1
    return (hit.withColumn("end", rec_end).where(F.col("end") >= start).dropDuplicates()
            .select("batch", "sample", "qname", "flag", "pos", "end", "cigar"))


def callable_reads(aligned: DataFrame, min_mapq: int = 20) -> DataFrame:
    """Records a variant caller may use: mapped, not secondary, QC-failed or duplicate,
    min_mapq <= MAPQ < 255 (255 = unavailable); supplementary records stay."""
    bits = C.FLAG_UNMAPPED | C.FLAG_SECONDARY | C.FLAG_QCFAIL | C.FLAG_DUPLICATE
    return aligned.dropDuplicates().where(
        C.lacks_flags(bits) & F.col("contig").isNotNull() & F.col("pos").isNotNull()
        & F.col("cigar").isNotNull() & (F.col("mapq") >= min_mapq) & (F.col("mapq") < 255))
