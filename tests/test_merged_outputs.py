"""Batches merged into one cohort, and SAM files, on rows made up for the test."""

import glob
from strandline.plans import cohort
from strandline.sources import tables as T


def test_merged_calls_spell_the_same_bases(spark, odd, sf001):
    for root in (odd, sf001):
        merged = {(r.contig, r.pos, r.batch, r["sample"]): r for r in cohort.merge_batches(spark, root).collect()}
        calls = T.cohort_calls(spark, root).distinct().collect()
        assert {(r.contig, r.pos, r.batch, r["sample"]) for r in calls} == set(merged)
        for r in calls:
            m = merged[r.contig, r.pos, r.batch, r["sample"]]
            if m.gt == "./.":
                continue
            tail = m.ref[len(r.ref):]
            own = [b if b == "*" or b[0] == "<" else b + tail for b in (r.ref.upper(), *r.alts.upper().split(","))]
            new = [m.ref, *m.alts.split(",")]
            spell = lambda gt, names: [x if x == "." else names[int(x)] for x in gt.replace("|", "/").split("/")]
            assert spell(r.gt, own) == spell(m.gt, new)
