"""Read quality control over FASTQ records held as rows.

Records are deduplicated once (``clean_records``), with an explicit hash
repartition on the pair key ``(batch, sample, read_idx)``.  The distinct
aggregate and the mate join both accept that partitioning, so pairing mates
costs a single shuffle; a hot sample is spread by ``read_idx``.  Per-base
reports explode bases and aggregate immediately, so only partial counts cross
the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from strandline.functions import reads as R

PAIR_KEY = ["batch", "sample", "read_idx"]
RECORD_KEY = ["batch", "sample", "mate", "read_idx"]

# Read filter defaults: qualities below 15 are low; more than 40% low fails;
# more than 5 N fails; fewer than 15 bases fails.
LOW_QUAL = 15
MAX_LOW_PCT = 40
MAX_N = 5
MIN_LEN = 15
# Name prefixes of two-colour instruments, whose no-signal base reads as G.
TWO_COLOUR_PREFIXES = ("A", "NB", "NS")
POLYG_MIN_LEN = 10
KMER = 5


def distinct_records(reads: DataFrame) -> DataFrame:
    """Exact repeats removed, partitioned by the pair key for the steps that follow."""
    return reads.repartition(*PAIR_KEY).dropDuplicates()


def clean_records(reads: DataFrame) -> DataFrame:
    """Distinct records whose quality string is as long as the sequence."""
    return distinct_records(reads).where(F.length("qual") == F.length("seq"))


def pair_mates(reads: DataFrame) -> DataFrame:
    """Status of every (batch, sample, read_idx): paired, orphan or conflict, and name agreement."""
    recs = clean_records(reads).withColumn("core", R.read_name_core("name"))
    agg = recs.groupBy(*PAIR_KEY).agg(
        F.count_if(F.col("mate") == 1).alias("n1"), F.count_if(F.col("mate") == 2).alias("n2"),
        F.min(F.when(F.col("mate") == 1, F.col("core"))).alias("c1"),
        F.min(F.when(F.col("mate") == 2, F.col("core"))).alias("c2"))
    status = (F.when((F.col("n1") > 1) | (F.col("n2") > 1), "conflict")
              .when((F.col("n1") == 1) & (F.col("n2") == 1), "paired")
              .when(F.col("n1") == 1, "orphan_mate1")
              .when(F.col("n2") == 1, "orphan_mate2"))
    return agg.where((F.col("n1") + F.col("n2")) > 0).select(
        *PAIR_KEY, status.alias("status"),
        F.when(status == "paired", F.col("c1") == F.col("c2")).alias("names_agree"))


def pairing_errors(status: DataFrame) -> DataFrame:
    """Samples with an orphan, a conflict or a name mismatch, with the count of each."""
    return (status.groupBy("batch", "sample").agg(
        F.count_if(F.col("status").startswith("orphan")).alias("orphans"),
        F.count_if(F.col("status") == "conflict").alias("conflicts"),
        F.count_if(F.col("names_agree") == F.lit(False)).alias("name_mismatches"))
        .where((F.col("orphans") + F.col("conflicts") + F.col("name_mismatches")) > 0))


def mate_pairs(records: DataFrame) -> DataFrame:
    """Mate 1 and mate 2 records sharing the pair key, side by side (name, seq, qual per mate)."""
    m1 = records.where(F.col("mate") == 1).select(
        *PAIR_KEY, F.col("name").alias("name1"), F.col("seq").alias("seq1"),
        F.col("qual").alias("qual1"))
    m2 = records.where(F.col("mate") == 2).select(
        *PAIR_KEY, F.col("name").alias("name2"), F.col("seq").alias("seq2"),
        F.col("qual").alias("qual2"))
    return m1.join(m2, PAIR_KEY)


# ------------------------------------------------------------------ poly-G

def is_two_colour(name="name"):
    """True for read names of two-colour instruments."""
    col = F.col(name) if isinstance(name, str) else name
    cond = F.lit(False)
    for p in TWO_COLOUR_PREFIXES:
        cond = cond | col.startswith(p)
    return cond


def polyg_cut(seq, min_len: int = POLYG_MIN_LEN, max_mismatch: int = 5, per_bases: int = 8):
    """Length of the 3' poly-G tail to cut: the largest t >= min_len whose t-th base
    from the end is G and whose last t bases hold at most min(5, t // 8) other bases.

    Only the 3' stretch holding at most ``max_mismatch`` non-G bases can qualify,
    so the scan runs over that short prefix of the reversed read.
    """
    col = F.col(seq) if isinstance(seq, str) else seq
    rev = F.reverse(F.upper(col))
    window = F.regexp_extract(rev, f"^(G*(?:[^G]G*){{0,{max_mismatch}}})", 1)
    init = F.struct(F.lit(0).alias("t"), F.lit(0).alias("bad"), F.lit(0).alias("best"))

    def step(acc, ch):
        t = acc["t"] + 1
        bad = acc["bad"] + F.when(ch != "G", 1).otherwise(0)
        ok = (t >= min_len) & (ch == "G") & (bad <= F.least(F.lit(max_mismatch),
                                                            F.floor(t / per_bases).cast("int")))
        return F.struct(t.alias("t"), bad.alias("bad"),
                        F.when(ok, t).otherwise(acc["best"]).alias("best"))

    return F.aggregate(F.split(window, ""), init, step)["best"]


def trim_polyg(reads: DataFrame) -> DataFrame:
    """Poly-G cut and trimmed length per record; reads of four-colour instruments get 0."""
    recs = clean_records(reads)
    cut = F.when(is_two_colour("name"), polyg_cut("seq")).otherwise(0).cast("int")
    return recs.select(*RECORD_KEY, cut.alias("cut"),
                       (F.length("seq") - cut).cast("int").alias("trimmed_length"))


# ------------------------------------------------------------------ read filter

def read_verdict(seq, qual, low_q: int = LOW_QUAL, max_low_pct: int = MAX_LOW_PCT,
                 max_n: int = MAX_N, min_len: int = MIN_LEN):
    """(length, low_q_bases, n_bases, verdict) of one read under the filter thresholds."""
    length = F.length(seq)
    low = R.count_quals_below(qual, low_q)
    n = R.count_bases(seq, "N")
    verdict = (F.when(low * 100 > length * max_low_pct, "low_quality")
               .when(n > max_n, "too_many_n")
               .when(length < min_len, "too_short")
               .otherwise("pass"))
    return length.cast("int"), low, n, verdict


def classify_reads(reads: DataFrame) -> DataFrame:
    """Filter verdict of every record with the counts behind it."""
    recs = clean_records(reads)
    length, low, n, verdict = read_verdict(F.col("seq"), F.col("qual"))
    return recs.select(*RECORD_KEY, length.alias("length"), low.alias("low_q_bases"),
                       n.alias("n_bases"), verdict.alias("verdict"))


# Rank of a failing verdict when the two mates of a pair disagree.
_FAIL_RANK = {"low_quality": 3, "too_short": 2, "too_many_n": 1, "pass": 0}


def pair_verdict(v1, v2):
    """'pass' when both mates pass, else the worse failing verdict of the two."""
    def rank(v):
        expr = F.lit(0)
        for name, r in _FAIL_RANK.items():
            expr = F.when(v == name, r).otherwise(expr)
        return expr
    worst = F.greatest(rank(v1), rank(v2))
    out = F.lit("pass")
    for name, r in _FAIL_RANK.items():
        out = F.when(worst == r, name).otherwise(out)
    return out


def judged_pairs(reads: DataFrame) -> DataFrame:
    """Mate pairs with each mate's verdict and the pair verdict."""
    pairs = mate_pairs(clean_records(reads))
    v1 = read_verdict(F.col("seq1"), F.col("qual1"))[3]
    v2 = read_verdict(F.col("seq2"), F.col("qual2"))[3]
    return (pairs.withColumn("verdict1", v1).withColumn("verdict2", v2)
            .withColumn("verdict", pair_verdict(F.col("verdict1"), F.col("verdict2"))))


def pairs_per_verdict(judged: DataFrame) -> DataFrame:
    """Pairs and reads per sample and pair verdict."""
    return (judged.groupBy("batch", "sample", "verdict")
            .agg(F.count(F.lit(1)).alias("pairs"))
            .withColumn("reads", F.col("pairs") * 2))


def passing_pairs(reads: DataFrame) -> DataFrame:
    """The clean read table: pairs whose two mates pass the filter."""
    return judged_pairs(reads).where(F.col("verdict") == "pass").select(
        *PAIR_KEY, "name1", "seq1", "qual1", "name2", "seq2", "qual2")


def pairs_as_records(pairs: DataFrame) -> DataFrame:
    """Side-by-side pairs back to one row per mate record."""
    return pairs.select(*PAIR_KEY, F.inline(F.array(
        F.struct(F.lit(1).alias("mate"), F.col("name1").alias("name"), F.col("seq1").alias("seq"),
                 F.col("qual1").alias("qual")),
        F.struct(F.lit(2).alias("mate"), F.col("name2").alias("name"), F.col("seq2").alias("seq"),
                 F.col("qual2").alias("qual")))))


# ------------------------------------------------------------------ reports

def read_stats_of(records: DataFrame) -> DataFrame:
    """Reads, bases, Q20/Q30 bases and rates, GC share and mean length per sample and mate."""
    agg = records.groupBy("batch", "sample", "mate").agg(
        F.count(F.lit(1)).alias("reads"),
        F.sum(F.length("seq")).cast("long").alias("bases"),
        F.sum(R.count_quals_at_least("qual", 20)).cast("long").alias("q20_bases"),
        F.sum(R.count_quals_at_least("qual", 30)).cast("long").alias("q30_bases"),
        F.sum(R.count_bases("seq", "GC")).cast("long").alias("gc_bases"))
    bases = F.col("bases")
    return agg.select("batch", "sample", "mate", "reads", "bases", "q20_bases", "q30_bases",
                      F.when(bases > 0, F.col("q20_bases") / bases).alias("q20_rate"),
                      F.when(bases > 0, F.col("q30_bases") / bases).alias("q30_rate"),
                      F.when(bases > 0, F.col("gc_bases") / bases).alias("gc_rate"),
                      (bases / F.col("reads")).alias("mean_length"))


def read_stats(reads: DataFrame) -> DataFrame:
    return read_stats_of(clean_records(reads))


def cycle_profile(reads: DataFrame) -> DataFrame:
    """Mean quality and base shares at every cycle, per sample and mate."""
    recs = clean_records(reads)
    bases = recs.select("batch", "sample", "mate", "qual",
                        F.posexplode(F.when(F.length("seq") > 0, F.split(F.upper("seq"), "")))
                        .alias("i", "b"))
    q = F.ascii(F.substring("qual", F.col("i") + 1, 1)) - 33
    per = bases.groupBy("batch", "sample", "mate", (F.col("i") + 1).cast("int").alias("cycle")).agg(
        F.count(F.lit(1)).alias("reads"), F.avg(q).alias("mean_qual"),
        *[F.count_if(F.col("b") == x).alias(f"_{x}") for x in "ACGTN"])
    n = F.col("reads")
    return per.select("batch", "sample", "mate", "cycle", "reads", "mean_qual",
                      *[(F.col(f"_{x}") / n).alias(f"{x.lower()}_rate") for x in "ACGTN"],
                      ((F.col("_G") + F.col("_C")) / n).alias("gc_rate"))


def kmer_counts(reads: DataFrame, k: int = KMER) -> DataFrame:
    """Occurrences of every N-free k-mer per sample, both mates, upper case."""
    recs = clean_records(reads).select("batch", "sample", F.upper("seq").alias("s"))
    starts = F.when(F.length("s") >= k, F.sequence(F.lit(1), F.length("s") - k + 1))
    kmers = recs.select("batch", "sample", F.explode(starts).alias("i"), "s").select(
        "batch", "sample", F.substring("s", F.col("i"), k).alias("kmer"))
    return (kmers.where(~F.col("kmer").contains("N")).groupBy("batch", "sample", "kmer")
            .agg(F.count(F.lit(1)).alias("count")))


def duplication_rate(reads: DataFrame) -> DataFrame:
    """Exact share of pairs whose two sequences repeat another pair's."""
    pairs = mate_pairs(clean_records(reads))
    agg = pairs.groupBy("batch", "sample").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("seq1", "seq2").alias("distinct_pairs"))
    return agg.withColumn("dup_rate", 1 - F.col("distinct_pairs") / F.col("pairs"))


def approx_duplication_rate(reads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct pair sequences estimated with HyperLogLog++ (relative sd ``rsd``)."""
    pairs = mate_pairs(clean_records(reads))
    agg = pairs.groupBy("batch", "sample").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.approx_count_distinct(F.concat_ws("\t", "seq1", "seq2"), rsd).alias("distinct_pairs"))
    return agg.select("batch", "sample", "pairs", F.col("distinct_pairs").cast("double"),
                      (1 - F.col("distinct_pairs") / F.col("pairs")).alias("dup_rate"))


def ingest_fastq(reads: DataFrame) -> DataFrame:
    """Valid, distinct records with names cut to their core, plus ``reason`` for invalid ones.

    Returns every distinct record with a nullable ``reason``; valid records have
    none.  Distinct records sharing (batch, sample, mate, read_idx) are all invalid.
    """
    recs = distinct_records(reads)
    w = Window.partitionBy(*RECORD_KEY)
    reason = (F.when(F.count(F.lit(1)).over(w) > 1, "conflicting_records")
              .when(F.length("qual") != F.length("seq"), "length_mismatch")
              .when(~F.col("seq").rlike("^[ACGTN]*$"), "bad_base")
              .when(~F.col("qual").rlike("^[!-~]*$"), "bad_quality"))
    return recs.withColumn("reason", reason).withColumn("core_name", R.read_name_core("name"))


def valid_records(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("reason").isNull()).select(
        *RECORD_KEY, F.col("core_name").alias("name"), "seq", "qual")


# ------------------------------------------------------------------ adapter overlap

ADAPTER_FIELDS = [T.StructField(name, T.IntegerType()) for name in ("insert_size", "trim1", "trim2")]


def _overlap_kernel(min_overlap: int, max_diff: int, max_diff_pct: int):
    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        comp = np.zeros(256, dtype=np.uint8)
        for a, b in zip(b"ACGTNacgtn", b"TGCANtgcan"):
            comp[a] = b
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            s1 = rb.column("seq1").to_pylist()
            s2 = rb.column("seq2").to_pylist()
            l1 = np.array([len(x) for x in s1], dtype=np.int64)
            l2 = np.array([len(x) for x in s2], dtype=np.int64)
            width = int(max(l1.max(), l2.max()))
            a = np.zeros((n, width), dtype=np.uint8)
            b = np.zeros((n, width), dtype=np.uint8)
            for i, (x, y) in enumerate(zip(s1, s2)):
                xb = np.frombuffer(x.upper().encode(), dtype=np.uint8)
                yb = comp[np.frombuffer(y.upper().encode(), dtype=np.uint8)][::-1]
                a[i, :len(xb)] = xb
                b[i, :len(yb)] = yb
            insert = np.full(n, -1, dtype=np.int64)
            found = np.zeros(n, dtype=bool)
            idx = np.arange(width)
            # Mate 1 starting ``off`` bases into the reverse-complemented mate 2
            # (off >= 0: normal overlap; off < 0: read-through past the insert).
            offsets = list(range(0, width - min_overlap + 1)) + \
                list(range(-1, -(width - min_overlap) - 1, -1))
            for off in offsets:
                if found.all():
                    break
                if off >= 0:
                    ov = np.minimum(l1 - off, l2)
                    aa = a[:, off:]
                    bb = b[:, :width - off]
                else:
                    ov = np.minimum(l1, l2 + off)
                    aa = a[:, :width + off]
                    bb = b[:, -off:]
                valid = idx[None, :aa.shape[1]] < ov[:, None]
                diff = ((aa != bb) & valid).sum(axis=1)
                limit = np.minimum(max_diff, (ov * max_diff_pct) // 100)
                ok = (~found) & (ov >= min_overlap) & (diff <= limit)
                if ok.any():
                    insert[ok] = (off + l2)[ok]
                    found |= ok
            ins = np.where(found, insert, 0)
            trim1 = np.where(found & (ins < l1), l1 - ins, 0)
            trim2 = np.where(found & (ins < l2), l2 - ins, 0)
            found_columns = {"insert_size": pa.array(insert, type=pa.int32(), mask=~found),
                             "trim1": pa.array(trim1, type=pa.int32()), "trim2": pa.array(trim2, type=pa.int32())}
            yield pa.RecordBatch.from_arrays([*rb.columns, *found_columns.values()],
                                             [*rb.schema.names, *found_columns])
    return kernel


def adapter_overlap(pairs: DataFrame, min_overlap: int = 30, max_diff: int = 5,
                    max_diff_pct: int = 20) -> DataFrame:
    """Insert size from overlapping mate 1 with the reverse complement of mate 2.

    Pairs whose mates overlap by at least ``min_overlap`` bases with at most
    min(max_diff, max_diff_pct% of the overlap) mismatches get an insert size;
    when the insert is shorter than a read, the read ran through into adapter
    and ``trim1``/``trim2`` say how many 3' bases to cut.  Offsets are tested
    for a whole Arrow batch of pairs at once with NumPy.
    """
    return pairs.mapInArrow(_overlap_kernel(min_overlap, max_diff, max_diff_pct),
                            T.StructType([*pairs.schema.fields, *ADAPTER_FIELDS]))


def trim_adapters(reads: DataFrame) -> DataFrame:
    """Pairs cut to their insert where mates read through, with insert size and cut tails."""
    over = adapter_overlap(mate_pairs(clean_records(reads)))
    keep1 = F.length("seq1") - F.col("trim1")
    keep2 = F.length("seq2") - F.col("trim2")
    return over.select(
        *PAIR_KEY, "insert_size", "trim1", "trim2",
        F.substring("seq1", F.lit(1), keep1).alias("seq1"),
        F.substring("qual1", F.lit(1), keep1).alias("qual1"),
        F.substring("seq2", F.lit(1), keep2).alias("seq2"),
        F.substring("qual2", F.lit(1), keep2).alias("qual2"),
        F.substring("seq1", keep1 + 1, F.col("trim1")).alias("tail1"),
        F.substring("seq2", keep2 + 1, F.col("trim2")).alias("tail2"))


def overlap_insert_sizes(trimmed: DataFrame) -> DataFrame:
    """Pairs per insert size (null = no overlap found) per sample, flagging the peak size."""
    hist = trimmed.groupBy("batch", "sample", "insert_size").agg(F.count(F.lit(1)).alias("pairs"))
    w = Window.partitionBy("batch", "sample").orderBy(
        F.col("insert_size").isNull(), F.col("pairs").desc(), F.col("insert_size"))
    return hist.withColumn("is_peak", (F.row_number().over(w) == 1) & F.col("insert_size").isNotNull())


def adapter_stats(trimmed: DataFrame, top: int = 20) -> DataFrame:
    """Reads and bases trimmed per sample and mate, and the ``top`` most common cut tails."""
    per_mate = trimmed.select("batch", "sample", F.inline(F.array(
        F.struct(F.lit(1).alias("mate"), F.col("trim1").alias("trim"), F.col("tail1").alias("tail")),
        F.struct(F.lit(2).alias("mate"), F.col("trim2").alias("trim"), F.col("tail2").alias("tail")))))
    totals = per_mate.groupBy("batch", "sample", "mate").agg(
        F.count_if(F.col("trim") > 0).alias("reads_trimmed"),
        F.sum("trim").cast("long").alias("bases_trimmed"))
    tails = (per_mate.where(F.col("trim") > 0).groupBy("batch", "sample", "mate", "tail")
             .agg(F.count(F.lit(1)).alias("tail_reads")))
    w = Window.partitionBy("batch", "sample", "mate").orderBy(F.col("tail_reads").desc(), "tail")
    ranked = tails.withColumn("tail_rank", F.row_number().over(w)).where(F.col("tail_rank") <= top)
    return totals.join(ranked, ["batch", "sample", "mate"], "left")


# ------------------------------------------------------------------ per-sample summary

def _rates(df: DataFrame, prefix: str) -> list:
    b = F.col(f"{prefix}_bases")
    return [F.when(b > 0, F.col(f"{prefix}_q20") / b).alias(f"{prefix}_q20_rate"),
            F.when(b > 0, F.col(f"{prefix}_q30") / b).alias(f"{prefix}_q30_rate"),
            F.when(b > 0, F.col(f"{prefix}_gc") / b).alias(f"{prefix}_gc_rate")]


def _totals(records: DataFrame, prefix: str) -> DataFrame:
    return records.groupBy("batch", "sample").agg(
        F.count(F.lit(1)).alias(f"{prefix}_reads"),
        F.sum(F.length("seq")).cast("long").alias(f"{prefix}_bases"),
        F.sum(R.count_quals_at_least("qual", 20)).cast("long").alias(f"{prefix}_q20"),
        F.sum(R.count_quals_at_least("qual", 30)).cast("long").alias(f"{prefix}_q30"),
        F.sum(R.count_bases("seq", "GC")).cast("long").alias(f"{prefix}_gc"))


def qc_summary_of(raw_records: DataFrame, clean_pair_rows: DataFrame, raw_pairs: DataFrame,
                  stages: DataFrame | None = None) -> DataFrame:
    """One row per sample: raw and clean reads and bases, share kept, Q20, Q30, GC, duplication."""
    raw = _totals(raw_records, "raw")
    clean = _totals(pairs_as_records(clean_pair_rows), "clean")
    dup = raw_pairs.groupBy("batch", "sample").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("seq1", "seq2").alias("distinct_pairs"))
    out = raw.join(clean, ["batch", "sample"], "left").join(dup, ["batch", "sample"], "left")
    if stages is not None:
        out = out.join(stages, ["batch", "sample"], "left")
    z = F.lit(0)
    cols = ["batch", "sample"] + (["stage"] if stages is not None else []) + [
        "raw_reads", "raw_bases", F.coalesce("clean_reads", z).cast("long").alias("clean_reads"),
        F.coalesce("clean_bases", z).cast("long").alias("clean_bases"),
        (F.coalesce("clean_reads", z) / F.col("raw_reads")).alias("kept_rate"),
        *_rates(out, "raw"),
        F.when(F.col("clean_bases") > 0, F.col("clean_q20") / F.col("clean_bases")).alias("clean_q20_rate"),
        F.when(F.col("clean_bases") > 0, F.col("clean_q30") / F.col("clean_bases")).alias("clean_q30_rate"),
        F.when(F.col("clean_bases") > 0, F.col("clean_gc") / F.col("clean_bases")).alias("clean_gc_rate"),
        F.when(F.col("pairs") > 0, 1 - F.col("distinct_pairs") / F.col("pairs")).alias("dup_rate")]
    return out.select(*cols)


def trimmed_pairs(reads: DataFrame, polyg: str = "auto") -> DataFrame:
    """Pairs after poly-G trimming (two-colour names when ``polyg='auto'``) and adapter trimming."""
    pairs = mate_pairs(clean_records(reads))
    if polyg != "off":
        for m in ("1", "2"):
            cond = is_two_colour(f"name{m}") if polyg == "auto" else F.lit(True)
            cut = F.when(cond, polyg_cut(f"seq{m}")).otherwise(0)
            keep = F.length(f"seq{m}") - cut
            pairs = (pairs.withColumn(f"polyg{m}", cut.cast("int"))
                     .withColumn(f"seq{m}", F.substring(f"seq{m}", F.lit(1), keep))
                     .withColumn(f"qual{m}", F.substring(f"qual{m}", F.lit(1), keep)))
    over = adapter_overlap(pairs)
    keep1 = F.length("seq1") - F.col("trim1")
    keep2 = F.length("seq2") - F.col("trim2")
    return (over.withColumn("seq1", F.substring("seq1", F.lit(1), keep1))
            .withColumn("qual1", F.substring("qual1", F.lit(1), keep1))
            .withColumn("seq2", F.substring("seq2", F.lit(1), keep2))
            .withColumn("qual2", F.substring("qual2", F.lit(1), keep2)))


def read_qc_run(reads: DataFrame) -> DataFrame:
    """The full per-pair QC chain: pair, trim poly-G, trim adapters, filter; verdict per pair."""
    t = trimmed_pairs(reads)
    v1 = read_verdict(F.col("seq1"), F.col("qual1"))[3]
    v2 = read_verdict(F.col("seq2"), F.col("qual2"))[3]
    return t.withColumn("verdict", pair_verdict(v1, v2))
