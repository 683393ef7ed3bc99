"""Haplotypes of active regions and how well each read fits them.

The base changes and indels that enough reads of a region carry are its alleles; every set of
them found together on reads is a haplotype, beside the reference itself.  Each read is
scored against all haplotypes of its region with a pair hidden Markov model, in batches of
independent rows, so a deep region is spread over tasks like any other.  An allele's
likelihood is that of the best haplotype that has it, the reference's that of the best
without it: variants close together are judged jointly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions import cigar as C
from strandline.operators.alignments import callable_reads
from strandline.operators.normal_form import moved_left, with_reference
from strandline.operators.pileup import REGION_BIN, active_regions
from strandline.session import spread, stage_table

KEY = ["batch", "sample", "contig"]
REGION = [*KEY, "r_start", "r_end"]
#: Reference bases kept on either side of a region, so that alleles at its edge have context.
PAD = 25
GAP_OPEN, GAP_EXTEND = 10 ** -4.5, 0.1
PAIRS_AT_ONCE = 256


def _bins(lo, hi):
    return F.sequence(((lo - 1) / REGION_BIN).cast("long"), ((hi - 1) / REGION_BIN).cast("long"))


def region_alleles(piled: DataFrame, gaps: DataFrame, regions: DataFrame, tiles: DataFrame, min_alt: int) -> DataFrame:
    """Per region: its ``alleles`` seen in at least ``min_alt`` reads, and the genome around it from ``w_start`` on."""
    ref = F.upper("ref_base")
    bases = piled.select(*KEY, "pos", ref.alias("ref"), F.inline(F.array(*(
        F.struct(F.lit(b).alias("alt"), F.col(b.lower()).alias("n")) for b in "ACGT")))).where("alt <> ref")
    indels = gaps.select(*KEY, "pos", "span", F.inline("gaps")).where("base is null").select(
        *KEY, "pos", F.left("span", F.col("deleted") + 1).alias("ref"),
        F.concat(F.left("span", F.lit(1)), "inserted").alias("alt"), F.col("reads").alias("n"))
    alleles = bases.unionByName(indels).where(F.col("n") >= min_alt).withColumn("bin", ((F.col("pos") - 1) / REGION_BIN).cast("long"))
    named = regions.select(*KEY, F.col("start").alias("r_start"), F.col("end").alias("r_end"))
    found = (named.withColumn("bin", F.explode(_bins(F.col("r_start"), F.col("r_end")))).join(alleles, [*KEY, "bin"])
             .where("pos between r_start and r_end").groupBy(*REGION)
             .agg(F.array_sort(F.collect_list(F.struct("pos", "ref", "alt"))).alias("alleles")))
    windows = (found.select("contig", "r_start", "r_end").distinct()
               .withColumn("pos", F.greatest(F.lit(1), F.col("r_start") - PAD))
               .withColumn("deleted", F.col("r_end") + PAD - F.col("pos")))
    windows = with_reference(windows, tiles, name="window").select("contig", "r_start", "r_end", F.col("pos").alias("w_start"), "window")
    return found.join(windows, ["contig", "r_start", "r_end"])


def read_in_window(pos: int, steps: list, seq: str, qual: str, w_start: int, window: str, alleles: list) -> tuple[str, str, list[int]]:
    """Bases and qualities that a read aligns inside the window, and the numbers of the alleles it carries."""
    numbers = {(a["pos"], a["ref"], a["alt"]): i for i, a in enumerate(alleles)}
    w_end, first, last, carried = w_start + len(window), None, 0, []
    for step in steps:
        at, q, size, op = pos + step["r_off"], step["q_off"], step["len"], step["op"]
        if op in "M=X":
            lo, hi = max(at, w_start), min(at + size, w_end)
            if lo < hi:
                first, last = q + lo - at if first is None else first, q + hi - at
                carried += [numbers[key] for p in range(lo, hi)
                            if (key := (p, window[p - w_start], seq[q + p - at].upper())) in numbers]
        elif op in "ID" and w_start < at < w_end and first is not None:
            run = seq[q:q + size].upper() if op == "I" else window[at - w_start:at - w_start + size]
            moved, run, anchor = moved_left(window[:at - w_start], run, "")
            key = (at - moved - 1, anchor, anchor + run) if op == "I" else (at - moved - 1, anchor + run, anchor)
            carried += [numbers[key]] if key in numbers else []
    return seq[first or 0:last].upper(), qual[first or 0:last], sorted(set(carried))


def with_changes(window: str, w_start: int, alleles: list) -> str:
    """The window with the alleles put in; of two that overlap, the later one stays."""
    limit = len(window)
    for a in sorted(alleles, key=lambda a: (-a["pos"], -len(a["ref"]))):
        at = a["pos"] - w_start
        if at + len(a["ref"]) <= limit:
            window, limit = window[:at] + a["alt"] + window[at + len(a["ref"]):], at + (len(a["ref"]) > 1 or len(a["alt"]) > 1)
    return window


def pair_hmm(reads: list[str], quals: list[str], haplotypes: list[str]) -> np.ndarray:
    """log10 likelihood of each read given the haplotype beside it, summed over all alignments.

    A read may start and end anywhere in its haplotype.  All pairs advance together, one read
    base at a time; every row of the recursion is scaled to stay in range.
    """
    count, width = len(reads), max(map(len, haplotypes), default=0)
    length = np.array([len(r) for r in reads])
    hap = np.zeros((count, width), np.uint8)
    base = np.zeros((count, max(length, default=0)), np.uint8)
    error = np.ones(base.shape)
    for i, (r, q, h) in enumerate(zip(reads, quals, haplotypes)):
        hap[i, :len(h)] = np.frombuffer(h.encode(), np.uint8)
        base[i, :len(r)] = np.frombuffer(r.encode(), np.uint8)
        error[i, :len(r)] = 10 ** (-np.maximum(np.frombuffer(q.encode(), np.uint8).astype(float) - 33, 1) / 10)
    inside, unknown = hap > 0, ord("N")
    match, insert = np.zeros((count, width + 1)), np.zeros((count, width + 1))
    # Before the first base, the alignment stands at any place of the haplotype alike.
    delete = np.hstack([inside / inside.sum(axis=1, keepdims=True), np.zeros((count, 1))])
    scale, out = np.zeros(count), np.zeros(count)
    for i in range(base.shape[1]):
        b, e = base[:, i:i + 1], error[:, i:i + 1]
        same = (b == hap) | (b == unknown) | (hap == unknown)
        emit = np.where(same, 1 - e, e / 3) * inside
        before = (1 - 2 * GAP_OPEN) * match[:, :-1] + (1 - GAP_EXTEND) * (insert[:, :-1] + delete[:, :-1])
        insert = GAP_OPEN * match + GAP_EXTEND * insert
        match = np.hstack([np.zeros((count, 1)), emit * before])
        # Deletions run on along the haplotype; doubling the reach four times covers 16 bases, beyond which nothing counts.
        delete = np.zeros_like(match)
        delete[:, 1:] = GAP_OPEN * match[:, :-1]
        for reach in (1, 2, 4, 8):
            delete[:, reach:] += GAP_EXTEND ** reach * delete[:, :-reach].copy()
        size = np.maximum(match.max(axis=1), insert.max(axis=1))
        size = np.where(size > 0, size, 1)
        match, insert, delete = match / size[:, None], insert / size[:, None], delete / size[:, None]
        scale += np.log10(size)
        ends = length == i + 1
        out[ends] = (scale + np.log10(np.maximum((match + insert).sum(axis=1), 1e-300)))[ends]
    return out


def haplotype_likelihoods(aligned: DataFrame, piled: DataFrame, gaps: DataFrame, contigs: DataFrame, tiles: DataFrame,
                          min_alt: int = 2) -> DataFrame:
    """log10 likelihood of every callable read with and without each allele of its active region.

    ``piled`` and ``gaps`` are read more than once, so pass stored tables.
    """
    regions = region_alleles(piled, gaps, active_regions(piled, contigs, min_alt), tiles, min_alt)
    reads = callable_reads(aligned).where("seq is not null and qual is not null and length(seq) = length(qual)")
    end = F.col("pos") + C.ref_length("cigar") - 1
    reads = reads.select(*KEY, "qname", "flag", "pos", end.alias("end"), "seq", "qual", C.cigar_steps("cigar").alias("steps"))
    met = (reads.withColumn("bin", F.explode(_bins(F.col("pos"), F.col("end"))))
           .join(regions.withColumn("bin", F.explode(_bins(F.col("r_start"), F.col("r_end")))), [*KEY, "bin"])
           .where((F.col("pos") <= F.col("r_end")) & (F.col("end") >= F.col("r_start"))
                  & (F.col("bin") == ((F.greatest("pos", "r_start") - 1) / REGION_BIN).cast("long"))))

    @F.pandas_udf("seq string, qual string, carried array<int>")
    def look(pos, steps, seq, qual, w_start, window, alleles):
        import pandas as pd

        return pd.DataFrame([read_in_window(*row) for row in zip(pos, steps, seq, qual, w_start, window, alleles)],
                            columns=["seq", "qual", "carried"])

    seen = stage_table(met.select(*REGION, "qname", "flag", look("pos", "steps", "seq", "qual", "w_start", "window", "alleles")
                                  .alias("read")).where("read.seq <> ''"), "region-reads")
    sets = seen.groupBy(*REGION, "read.carried").count().where((F.col("count") >= min_alt) & (F.size("carried") > 0))
    haplotypes = sets.groupBy(*REGION).agg(F.array_sort(F.collect_list("carried")).alias("sets"))

    @F.pandas_udf("array<struct<number:int,log10_ref:double,log10_alt:double>>")
    def score(seq, qual, w_start, window, alleles, sets):
        import pandas as pd

        rows, pairs, out = list(zip(seq, qual, w_start, window, alleles, sets)), [], []
        for s, q, start, w, named, found in rows:
            pairs += [(s, q, with_changes(w, start, [named[i] for i in group])) for group in ([], *found)]
        values = np.concatenate([pair_hmm(*zip(*pairs[i:i + PAIRS_AT_ONCE])) for i in range(0, len(pairs), PAIRS_AT_ONCE)] or [[]])
        at = 0
        for *_, named, found in rows:
            groups, own = [set(), *map(set, found)], values[at:at + len(found) + 1]
            at += len(groups)
            out.append([{"number": i, "log10_ref": max(v for v, g in zip(own, groups) if i not in g),
                         "log10_alt": max(v for v, g in zip(own, groups) if i in g)}
                        for i in range(len(named)) if any(i in g for g in groups)])
        return pd.Series(out)

    scored = (spread(seen.join(regions, REGION).join(haplotypes, REGION))
              .select(*REGION, "qname", "flag", "alleles",
                      F.explode(score("read.seq", "read.qual", "w_start", "window", "alleles", "sets")).alias("s")))
    allele = F.get("alleles", F.col("s.number"))
    return scored.select(*KEY, F.col("r_start").alias("region_start"), F.col("r_end").alias("region_end"), "qname", "flag",
                         allele["pos"].alias("pos"), allele["ref"].alias("ref"), allele["alt"].alias("alt"), "s.log10_ref", "s.log10_alt")
