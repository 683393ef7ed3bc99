"""Alignment statistics per sample: summary numbers, depth, insert sizes, histograms.

Depth is never computed per base.  Each aligned CIGAR block becomes a +1/-1
event pair, cut at fixed genome-bin edges so that every bin is independent; a
running sum inside each (sample, contig, bin) window gives constant-depth
segments.  Only segments touching a bin edge are stitched in a second pass
over at most two rows per bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strandline.functions import cigar as C
from strandline.functions import reads as R
from strandline.operators.alignments import counted_for_depth, distinct_alignments
from strandline.operators.common import batch_contig_grid, bounded_broadcast, windows_of
from strandline.operators.genome import bin_composition

DEPTH_BIN = 100_000
SAMPLE_CONTIG = ["batch", "sample", "contig"]
PRIMARY = C.FLAG_SECONDARY | C.FLAG_SUPPLEMENTARY


def alignment_summary(aligned: DataFrame) -> DataFrame:
    """Summary numbers per sample; duplicates count, secondary and supplementary reported apart."""
    recs = distinct_alignments(aligned)
    primary = C.lacks_flags(PRIMARY)
    mapped = primary & C.lacks_flags(C.FLAG_UNMAPPED)
    seq_len = F.coalesce(F.length("seq"), F.lit(0))
    aligned_bases = F.coalesce(C.op_length_sum("cigar", "M=X"), F.lit(0))
    qual_n = F.when(primary & F.col("qual").isNotNull(), F.length("qual")).otherwise(0)
    qual_sum = F.when(primary & F.col("qual").isNotNull(), R.phred_sum("qual")).otherwise(0)
    agg = recs.groupBy("batch", "sample").agg(
        F.count_if(primary).alias("sequences"),
        F.count_if(mapped).alias("mapped"),
        F.count_if(primary & C.has_flag(C.FLAG_UNMAPPED)).alias("unmapped"),
        F.count_if(primary & C.has_flag(C.FLAG_PAIRED)).alias("paired"),
        F.count_if(mapped & C.has_flag(C.FLAG_PROPER)).alias("proper"),
        F.count_if(primary & C.has_flag(C.FLAG_DUPLICATE)).alias("duplicates"),
        F.count_if(mapped & (F.col("mapq") == 0)).alias("mapq0"),
        F.count_if(mapped & C.has_flag(C.FLAG_PAIRED) & C.lacks_flags(C.FLAG_MATE_UNMAPPED)
                   & (F.col("mate_contig") != F.col("contig"))).alias("cross_contig"),
        F.count_if(C.has_flag(C.FLAG_SECONDARY)).alias("secondary"),
        F.count_if(C.has_flag(C.FLAG_SUPPLEMENTARY)).alias("supplementary"),
        F.sum(F.when(mapped, seq_len).otherwise(0)).cast("long").alias("bases_mapped"),
        F.sum(F.when(mapped, F.coalesce("nm", F.lit(0))).otherwise(0)).cast("long").alias("mismatches"),
        F.sum(F.when(mapped, aligned_bases).otherwise(0)).alias("_aligned"),
        F.avg(F.when(primary, F.length("seq"))).alias("mean_length"),
        F.sum(qual_sum).alias("_qsum"), F.sum(qual_n).alias("_qn"))
    return agg.select(
        "batch", "sample", *[F.col(c).cast("long").alias(c) for c in (
            "sequences", "mapped", "unmapped", "paired", "proper", "duplicates", "mapq0",
            "cross_contig", "secondary", "supplementary")],
        "bases_mapped", "mismatches",
        F.when(F.col("_aligned") > 0, F.col("mismatches") / F.col("_aligned")).alias("error_rate"),
        "mean_length",
        F.when(F.col("_qn") > 0, F.col("_qsum") / F.col("_qn")).alias("mean_qual"))


def aligned_blocks(recs: DataFrame) -> DataFrame:
    """One row per M, = or X block: batch, sample, contig, start, end (reference, closed)."""
    steps = C.cigar_steps("cigar")
    blocks = F.filter(steps, lambda s: s["op"].isin("M", "=", "X"))
    return recs.select("batch", "sample", "contig", "pos", F.explode(blocks).alias("b")).select(
        "batch", "sample", "contig", (F.col("pos") + F.col("b.r_off")).alias("start"),
        (F.col("pos") + F.col("b.r_off") + F.col("b.len") - 1).alias("end"))


def binned_segments(blocks: DataFrame, bin_size: int = DEPTH_BIN) -> DataFrame:
    """Constant-depth segments inside each genome bin (depth >= 1), with the bin index."""
    first = ((F.col("start") - 1) / bin_size).cast("long")
    last = ((F.col("end") - 1) / bin_size).cast("long")
    pieces = blocks.select(*SAMPLE_CONTIG, "start", "end",
                           F.explode(F.sequence(first, last)).alias("bin"))
    lo = F.greatest("start", F.col("bin") * bin_size + 1)
    hi = F.least("end", (F.col("bin") + 1) * bin_size)
    events = pieces.select(*SAMPLE_CONTIG, "bin", F.inline(F.array(
        F.struct(lo.alias("p"), F.lit(1).alias("d")),
        F.struct((hi + 1).alias("p"), F.lit(-1).alias("d")))))
    net = (events.groupBy(*SAMPLE_CONTIG, "bin", "p").agg(F.sum("d").alias("d"))
           .where(F.col("d") != 0))
    w = Window.partitionBy(*SAMPLE_CONTIG, "bin").orderBy("p")
    runs = (net.withColumn("depth", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("next", F.lead("p").over(w)))
    return runs.where((F.col("depth") > 0) & F.col("next").isNotNull()).select(
        *SAMPLE_CONTIG, "bin", F.col("p").alias("start"), (F.col("next") - 1).alias("end"),
        F.col("depth").cast("int").alias("depth"))


def stitch_segments(segments: DataFrame, bin_size: int = DEPTH_BIN) -> DataFrame:
    """Maximal runs: merge equal-depth segments that meet across a bin edge."""
    edge = ((F.col("start") == F.col("bin") * bin_size + 1)
            | (F.col("end") == (F.col("bin") + 1) * bin_size))
    inner = segments.where(~edge).select(*SAMPLE_CONTIG, "start", "end", "depth")
    cand = segments.where(edge)
    w = Window.partitionBy(*SAMPLE_CONTIG).orderBy("start")
    prev_end, prev_depth = F.lag("end").over(w), F.lag("depth").over(w)
    new = (prev_end.isNull() | (prev_end + 1 != F.col("start")) | (prev_depth != F.col("depth")))
    runs = (cand.withColumn("_new", new.cast("int"))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*SAMPLE_CONTIG, "_run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.first("depth").alias("depth"))
            .drop("_run"))
    return inner.unionByName(runs)


def depth_segments(aligned: DataFrame, bin_size: int = DEPTH_BIN) -> DataFrame:
    """Maximal runs of constant depth >= 1 per sample and contig."""
    blocks = aligned_blocks(counted_for_depth(distinct_alignments(aligned)))
    return stitch_segments(binned_segments(blocks, bin_size), bin_size)


def coverage_histogram(aligned: DataFrame, hi: int = 30, bin_size: int = DEPTH_BIN) -> DataFrame:
    """Positions per depth 1..hi, and one bin hi + 1 for deeper positions."""
    segs = binned_segments(aligned_blocks(counted_for_depth(distinct_alignments(aligned))), bin_size)
    return (segs.groupBy("batch", "sample", F.least("depth", F.lit(hi + 1)).alias("depth_bin"))
            .agg(F.sum(F.col("end") - F.col("start") + 1).cast("long").alias("positions")))


def insert_size_stats(aligned: DataFrame) -> DataFrame:
    """Pairs per |TLEN| by orientation, counted once through the first mate."""
    recs = distinct_alignments(aligned).where(
        C.has_flag(C.FLAG_FIRST)
        & C.lacks_flags(C.FLAG_UNMAPPED | C.FLAG_MATE_UNMAPPED | PRIMARY)
        & (F.col("mate_contig") == F.col("contig")) & (F.col("tlen") != 0))
    rev, mrev = C.has_flag(C.FLAG_REVERSE), C.has_flag(C.FLAG_MATE_REVERSE)
    fwd_pos = F.when(~rev, F.col("pos")).otherwise(F.col("mate_pos"))
    rev_pos = F.when(~rev, F.col("mate_pos")).otherwise(F.col("pos"))
    orient = (F.when(rev == mrev, "other").when(fwd_pos <= rev_pos, "inward").otherwise("outward"))
    return (recs.withColumn("_o", orient)
            .groupBy("batch", "sample", F.abs("tlen").alias("insert_size"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(F.col("_o") == "inward").alias("inward"),
                 F.count_if(F.col("_o") == "outward").alias("outward"),
                 F.count_if(F.col("_o") == "other").alias("other")))


def _mate_number():
    return (F.when(C.has_flag(C.FLAG_FIRST), 1).when(C.has_flag(C.FLAG_SECOND), 2).otherwise(0))


def read_histograms(aligned: DataFrame) -> DataFrame:
    """Read length, MAPQ and GC distributions per mate and rolled up over all (mate 0)."""
    recs = distinct_alignments(aligned).where(C.lacks_flags(PRIMARY))
    n = F.length("seq")
    gc = ((R.count_bases("seq", "GC") * 200 + n) / (n * 2)).cast("int")
    def measure(name, value):
        return F.named_struct(F.lit("measure"), F.lit(name), F.lit("value"), value.cast("int"))

    measures = F.filter(F.array(
        F.when(F.col("seq").isNotNull(), measure("length", n)),
        F.when(C.lacks_flags(C.FLAG_UNMAPPED), measure("mapq", F.col("mapq"))),
        F.when(n > 0, measure("gc", gc))),
        lambda m: m.isNotNull())
    mates = F.array_distinct(F.array(_mate_number(), F.lit(0)))
    rows = (recs.select("batch", "sample", F.explode(mates).alias("mate"), measures.alias("_m"))
            .select("batch", "sample", "mate", F.inline("_m")))
    return (rows.groupBy("batch", "sample", "measure", F.col("mate").cast("int").alias("mate"),
                         F.col("value").cast("int").alias("value"))
            .agg(F.count(F.lit(1)).alias("reads")))


def alignment_cycle_profile(aligned: DataFrame) -> DataFrame:
    """Base counts and mean quality per sequencing cycle, reverse reads turned back."""
    recs = distinct_alignments(aligned).where(
        C.lacks_flags(PRIMARY) & F.col("seq").isNotNull() & F.col("qual").isNotNull()
        & (F.length("seq") == F.length("qual")) & (F.length("seq") > 0))
    rev = C.has_flag(C.FLAG_REVERSE)
    seq = F.upper(F.when(rev, R.reverse_complement("seq")).otherwise(F.col("seq")))
    qual = F.when(rev, F.reverse("qual")).otherwise(F.col("qual"))
    bases = recs.select("batch", "sample", _mate_number().alias("mate"), qual.alias("q"),
                        F.posexplode(F.split(seq, "")).alias("i", "b"))
    phred = F.ascii(F.substring("q", F.col("i") + 1, 1)) - 33
    return bases.groupBy("batch", "sample", F.col("mate").cast("int").alias("mate"),
                         (F.col("i") + 1).cast("int").alias("cycle")).agg(
        F.count(F.lit(1)).alias("reads"), F.avg(phred).alias("mean_qual"),
        *[F.count_if(F.col("b") == x.upper()).alias(x) for x in "acgtn"])


def alignment_indels(aligned: DataFrame) -> DataFrame:
    """Insertion and deletion events by kind, length and sequencing cycle."""
    recs = distinct_alignments(aligned).where(
        C.lacks_flags(C.FLAG_UNMAPPED | PRIMARY) & F.col("cigar").isNotNull())
    steps = F.filter(C.cigar_steps("cigar"), lambda s: s["op"].isin("I", "D"))
    ev = recs.select("batch", "sample", "flag", C.query_length("cigar").alias("qlen"),
                     F.explode(steps).alias("s"))
    ins = F.col("s.op") == "I"
    after = F.col("qlen") - F.col("s.q_off") - F.when(ins, F.col("s.len")).otherwise(0)
    cycle = F.when(C.has_flag(C.FLAG_REVERSE), after + 1).otherwise(F.col("s.q_off") + 1)
    return ev.groupBy("batch", "sample", F.when(ins, "ins").otherwise("del").alias("kind"),
                      F.col("s.len").cast("int").alias("length"),
                      cycle.cast("int").alias("cycle")).agg(F.count(F.lit(1)).alias("events"))


def sample_contig_grid(recs: DataFrame, contigs: DataFrame) -> DataFrame:
    """(batch, sample) of the records fanned out to every index contig, by equi-join."""
    return batch_contig_grid(recs.select("batch", "sample").distinct(), contigs)


def gc_depth(aligned: DataFrame, tiles: DataFrame, contigs: DataFrame, bin_size: int = 20_000,
             depth_bin: int = DEPTH_BIN) -> DataFrame:
    """Percentiles of bin mean depth per sample and GC percent of ``bin_size`` genome bins."""
    recs = distinct_alignments(aligned)
    segs = binned_segments(aligned_blocks(counted_for_depth(recs)), depth_bin)
    first = ((F.col("start") - 1) / bin_size).cast("long")
    last = ((F.col("end") - 1) / bin_size).cast("long")
    cut = segs.select(*SAMPLE_CONTIG, "start", "end", "depth",
                      F.explode(F.sequence(first, last)).alias("gbin"))
    overlap = (F.least("end", (F.col("gbin") + 1) * bin_size)
               - F.greatest("start", F.col("gbin") * bin_size + 1) + 1)
    depth = cut.groupBy(*SAMPLE_CONTIG, F.col("gbin").alias("bin")).agg(
        F.sum(overlap * F.col("depth")).alias("depth_sum"))
    comp = bin_composition(tiles, bin_size).where(F.col("acgt") > 0).withColumn(
        "gc_percent", ((F.col("gc") * 200 + F.col("acgt")) / (F.col("acgt") * 2)).cast("int"))
    grid = sample_contig_grid(recs, contigs)
    bins = grid.join(comp, "contig").withColumn(
        "bin_len", F.least((F.col("bin") + 1) * bin_size, F.col("length")) - F.col("bin") * bin_size)
    full = bins.join(depth, SAMPLE_CONTIG + ["bin"], "left").withColumn(
        "mean_depth", F.coalesce("depth_sum", F.lit(0)) / F.col("bin_len"))
    qs = F.percentile("mean_depth", [0.1, 0.25, 0.5, 0.75, 0.9])
    agg = full.groupBy("batch", "sample", "gc_percent").agg(
        F.count(F.lit(1)).alias("bins"), qs.alias("_q"))
    return agg.select("batch", "sample", F.col("gc_percent").cast("int"), "bins",
                      *[F.get("_q", i).alias(n) for i, n in enumerate(("p10", "p25", "p50", "p75", "p90"))])


def approx_depth_quantiles(aligned: DataFrame, contigs: DataFrame, depth_bin: int = DEPTH_BIN) -> DataFrame:
    """Median and 90th percentile of depth over every position of every index contig.

    The depth histogram per sample and contig (positions per depth, from the
    segments) is tiny, so the quantiles read off it are exact, well within the
    1% rank tolerance the report promises.
    """
    recs = distinct_alignments(aligned)
    segs = binned_segments(aligned_blocks(counted_for_depth(recs)), depth_bin)
    hist = segs.groupBy(*SAMPLE_CONTIG, "depth").agg(
        F.sum(F.col("end") - F.col("start") + 1).alias("n"))
    lists = hist.groupBy(*SAMPLE_CONTIG).agg(
        F.array_sort(F.collect_list(F.struct("depth", "n"))).alias("h"),
        F.sum("n").alias("covered"))
    grid = sample_contig_grid(recs, contigs)
    full = grid.join(lists, SAMPLE_CONTIG, "left")
    zero = F.col("length") - F.coalesce("covered", F.lit(0))
    h = F.concat(F.array(F.struct(F.lit(0).alias("depth"), zero.alias("n"))),
                 F.coalesce("h", F.array().cast("array<struct<depth:int,n:bigint>>")))

    def quantile(q):
        target = F.floor(F.col("length") * q)
        init = F.struct(F.lit(0).cast("long").alias("cum"), F.lit(None).cast("int").alias("v"))

        def step(acc, e):
            cum = acc["cum"] + e["n"]
            hit = acc["v"].isNull() & (cum > target)
            return F.struct(cum.alias("cum"), F.when(hit, e["depth"]).otherwise(acc["v"]).alias("v"))
        return F.aggregate(h, init, step)["v"]

    return full.select(*SAMPLE_CONTIG, quantile(0.5).cast("int").alias("p50"),
                       quantile(0.9).cast("int").alias("p90"))
