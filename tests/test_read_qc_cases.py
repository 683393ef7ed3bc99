"""Small worked cases for the read QC operators, on rows the tests build."""

import random

from pyspark.sql import functions as F

from strandline.functions.reads import reverse_complement
from strandline.operators import read_qc as Q

ADAPTER = "AGATCGGAAGAGC"
SCHEMA = "sample string, batch string, mate int, read_idx bigint, name string, seq string, qual string"


def _revcomp(s):
    return s.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def _pair_rows(fragment, read_len, idx, name="M00:1:FC:1:1:1:1"):
    r1 = (fragment + ADAPTER + "G" * read_len)[:read_len]
    r2 = (_revcomp(fragment) + ADAPTER + "G" * read_len)[:read_len]
    return [("S1", "B1", 1, idx, name + "/1", r1, "I" * read_len),
            ("S1", "B1", 2, idx, name + "/2", r2, "I" * read_len)]


def test_overlap_finds_short_inserts_and_leaves_long_ones(spark):
    rng = random.Random(7)
    rows = []
    sizes = {0: 60, 1: 95, 2: 130, 3: 400}
    for idx, size in sizes.items():
        frag = "".join(rng.choice("ACGT") for _ in range(size))
        rows += _pair_rows(frag, 100, idx)
    reads = spark.createDataFrame(rows, SCHEMA)
    got = {r.read_idx: r for r in Q.trim_adapters(reads).collect()}
    assert got[0].insert_size == 60 and got[0].trim1 == 40 and got[0].trim2 == 40
    assert got[1].insert_size == 95 and got[1].trim1 == 5
    assert got[2].insert_size == 130 and got[2].trim1 == 0
    assert got[3].insert_size is None and got[3].trim1 == 0
    assert got[0].seq1 == rows[0][5][:60]


def test_polyg_cut_edges(spark):
    core = "ACGTACGTAC" * 5
    cases = {
        0: core + "G" * 12,               # clean 12-G tail
        1: core + "G" * 9,                # too short to count
        2: core + "GGGGAGGGGGGGG",        # one non-G inside 13 bases: allowed (13 // 8 = 1)
        3: core + "GAGAGGGGGGGG",         # two non-G in 12 bases: only the last 8 (+) qualify
    }
    rows = [("S1", "B1", 1, i, "A01:1:FC:1:1:1:1", s, "I" * len(s)) for i, s in cases.items()]
    rows.append(("S1", "B1", 1, 9, "M01:1:FC:1:1:1:1", cases[0], "I" * len(cases[0])))  # four-colour
    out = {r.read_idx: r.cut for r in Q.trim_polyg(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[0] == 12
    assert out[1] == 0
    assert out[2] == 13
    assert out[3] == 10
    assert out[9] == 0


def test_filter_threshold_edges(spark):
    def rec(i, seq, qual):
        return ("S1", "B1", 1, i, "r", seq, qual)
    q14, q15 = chr(33 + 14), chr(33 + 15)
    rows = [rec(0, "A" * 100, q14 * 40 + "I" * 60), rec(1, "A" * 100, q14 * 41 + "I" * 59),
            rec(2, "A" * 100, q15 * 100), rec(3, "N" * 5 + "A" * 95, "I" * 100),
            rec(4, "N" * 6 + "A" * 94, "I" * 100), rec(5, "A" * 15, "I" * 15), rec(6, "A" * 14, "I" * 14)]
    got = {r.read_idx: r.verdict for r in Q.classify_reads(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: "pass", 1: "low_quality", 2: "pass", 3: "pass", 4: "too_many_n",
                   5: "pass", 6: "too_short"}


def test_reverse_complement_expression(spark):
    df = spark.createDataFrame([("ACGTNacgt",)], "s string")
    assert df.select(reverse_complement("s")).first()[0] == "acgtNACGT"


def test_qc_summary_counts_agree_with_filter(spark, odd):
    from strandline.plans import read_qc as P
    summary = P.qc_summary(spark, odd)
    # Samples that arrive raw are trimmed before they are filtered.
    trimmed = P.sample_read_qc(spark, odd).select("batch", "sample", F.col("clean_reads").alias("r"))
    passed = (P.filter_pairs(spark, odd).where(F.col("verdict") == "pass")
              .select("batch", "sample", F.col("reads").alias("r"))
              .join(trimmed, ["batch", "sample"], "left_anti").unionByName(trimmed))
    joined = summary.join(passed, ["batch", "sample"], "left")
    assert joined.where(F.coalesce("r", F.lit(0)) != F.col("clean_reads")).count() == 0
