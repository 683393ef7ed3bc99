"""Cohort post-processing: SNP/indel split, density, tags, repair and checks.

The input is a batch's joint-called file in long form: ``sites`` (one row per
record) and ``calls`` (one row per record and sample).  Genotypes never get
pivoted to wide rows, so no row grows with the cohort.  Per-record statistics
are hash aggregates of the calls (partial aggregation on the map side) joined
back to the records on the record key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strandline.functions import alleles as A
from strandline.operators.common import batch_contig_grid, bounded_broadcast, windows_of
from strandline.sources.tables import RECORD_KEY

DENSITY_WINDOW = 20_000


# ---------------------------------------------------------------- records and sets

def distinct_records(sites: DataFrame) -> DataFrame:
    """Sites with exact repeats removed (a re-sent record counts once)."""
    return sites.dropDuplicates()


def typed_records(sites: DataFrame) -> DataFrame:
    """Distinct records with ``kinds``: the kind of each ALT in list order."""
    return distinct_records(sites).withColumn("kinds", A.record_kinds("ref", "alts"))


def classify_variants(sites: DataFrame) -> DataFrame:
    """One row per record and ALT with the ALT's kind."""
    recs = distinct_records(sites).select(*RECORD_KEY)
    return (recs.select(*RECORD_KEY, F.posexplode(A.alt_list("alts")).alias("i", "alt"))
            .select("batch", "contig", "pos", "ref", "alts",
                    (F.col("i") + 1).cast("int").alias("alt_idx"), "alt",
                    A.allele_kind("ref", "alt").alias("kind")))


def snp_set(sites: DataFrame) -> DataFrame:
    """Records none of whose ALTs is an indel (MNP records stay, mixed records leave)."""
    return (typed_records(sites).where(A.in_snp_set("kinds"))
            .select("batch", "contig", "pos", "ref", "alts", "qual", "filter"))


def indel_set(sites: DataFrame) -> DataFrame:
    """Records none of whose ALTs is a SNP."""
    return (typed_records(sites).where(A.in_indel_set("kinds"))
            .select("batch", "contig", "pos", "ref", "alts", "qual", "filter"))


def records_by_set(sites: DataFrame) -> DataFrame:
    """Typed records fanned out to the sets they belong to, with a ``set`` column."""
    return (typed_records(sites)
            .select("*", F.explode(A.variant_set_names("kinds")).alias("set")))


# ---------------------------------------------------------------- contigs and density

def listed_names(wanted: DataFrame) -> DataFrame:
    """Distinct non-empty names of the wanted list, stripped of surrounding white space."""
    name = F.regexp_replace(F.col("contig"), r"^\s+|\s+$", "")
    return (wanted.select(name.alias("contig")).where(F.col("contig").isNotNull()
                                                      & (F.length("contig") > 0))
            .distinct())


def load_contigs(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Contig index with a ``listed`` flag from an exact, case-sensitive match."""
    names = bounded_broadcast(listed_names(wanted).withColumn("listed", F.lit(True)))
    return (index.select("contig", "contig_idx", "length")
            .join(names, "contig", "left")
            .select("contig", "contig_idx", "length",
                    F.coalesce("listed", F.lit(False)).alias("listed")))


def unknown_wanted_contigs(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Wanted names that the contig index does not hold, for the run report."""
    return listed_names(wanted).join(index.select("contig"), "contig", "left_anti")


def snp_density(sites: DataFrame, contigs: DataFrame, window: int = DENSITY_WINDOW) -> DataFrame:
    """SNP-set records per batch, contig and window, empty windows included."""
    snps = snp_set(sites)
    counts = (snps.groupBy("batch", "contig",
                           ((F.col("pos") - 1) / F.lit(window)).cast("int").alias("window"))
              .agg(F.count(F.lit(1)).alias("snps")))
    batches = distinct_records(sites).select("batch").distinct()
    grid = batch_contig_grid(batches, contigs)
    grid = (grid.select("batch", "contig", "contig_idx", "length",
                        F.explode(windows_of(F.col("length"), window)).alias("window"))
            .withColumn("window_start", F.col("window").cast("long") * window + 1)
            .withColumn("window_end", F.least((F.col("window").cast("long") + 1) * window,
                                              F.col("length"))))
    return (grid.join(counts, ["batch", "contig", "window"], "left")
            .select("batch", "contig", "window", "contig_idx", "length",
                    "window_start", "window_end",
                    F.coalesce("snps", F.lit(0)).cast("long").alias("snps")))


def select_contigs(density: DataFrame, wanted: DataFrame) -> DataFrame:
    """Density rows of contigs named on the wanted list (exact names, semi-join)."""
    return density.join(bounded_broadcast(listed_names(wanted)), "contig", "left_semi")


def density_track(density: DataFrame, wanted: DataFrame) -> DataFrame:
    """Listed-contig windows with contig order, length and SNPs per kilobase."""
    return (select_contigs(density, wanted)
            .select("batch", "contig", "window", "contig_idx",
                    F.col("length").alias("contig_length"), "window_start", "window_end", "snps",
                    (F.col("snps") * 1000.0
                     / (F.col("window_end") - F.col("window_start") + 1)).alias("snps_per_kb")))


# ---------------------------------------------------------------- genotypes and tags

def parsed_calls(calls: DataFrame) -> DataFrame:
    """Calls with ``a1``, ``a2`` (allele indexes, null for '.') parsed from GT text."""
    g = A.parse_gt("gt")
    return calls.withColumn("_g", g).withColumn("a1", F.get("_g", 0)).withColumn(
        "a2", F.get("_g", 1)).drop("_g")


def allele_tallies(calls: DataFrame) -> DataFrame:
    """Per record: call-level totals (allele -1) and per-allele copy counts by zygosity.

    Each call contributes one summary entry plus one entry per non-null
    allele; a single hash aggregate (partial on the map side) produces both.
    Columns: record key, allele, calls, ns, missing, an, copies, hom, het, hemi.
    """
    c = parsed_calls(calls)
    n_called = (F.col("a1").isNotNull().cast("int") + F.col("a2").isNotNull().cast("int"))
    hom = F.col("a1").isNotNull() & F.col("a2").isNotNull() & (F.col("a1") == F.col("a2"))
    het = F.col("a1").isNotNull() & F.col("a2").isNotNull() & (F.col("a1") != F.col("a2"))
    hemi = n_called == 1

    def entry(allele, calls_, ns, missing, an, copies, h, t, m):
        return F.struct(allele.cast("int").alias("allele"), F.lit(calls_).cast("int").alias("calls"),
                        ns.cast("int").alias("ns"), missing.cast("int").alias("missing"),
                        an.cast("int").alias("an"), F.lit(copies).cast("int").alias("copies"),
                        h.cast("int").alias("hom"), t.cast("int").alias("het"),
                        m.cast("int").alias("hemi"))

    zero = F.lit(0)
    summary = entry(F.lit(-1), 1, n_called > 0, n_called == 0, n_called, 0, zero, zero, zero)

    def allele_entry(a):
        return entry(a, 0, zero, zero, zero, 1, hom, het, hemi)

    entries = F.filter(F.array(summary,
                               F.when(F.col("a1").isNotNull(), allele_entry(F.col("a1"))),
                               F.when(F.col("a2").isNotNull(), allele_entry(F.col("a2")))),
                       lambda e: e.isNotNull())
    exploded = c.select(*RECORD_KEY, F.inline(entries))
    return (exploded.groupBy(*RECORD_KEY, "allele")
            .agg(*[F.sum(x).cast("long").alias(x) for x in
                   ("calls", "ns", "missing", "an", "copies", "hom", "het", "hemi")]))


def record_alleles(sites: DataFrame) -> DataFrame:
    """Distinct records fanned out to one row per ALT (alt_idx from 1)."""
    return (distinct_records(sites).select(*RECORD_KEY, "qual", "filter", "dp",
                                           F.posexplode(A.alt_list("alts")).alias("i", "alt"))
            .withColumn("alt_idx", (F.col("i") + 1).cast("int")).drop("i")
            .withColumn("n_alts", F.size(A.alt_list("alts"))))


def fill_tags(sites: DataFrame, calls: DataFrame) -> DataFrame:
    """AN, NS, F_MISSING, MAF per record and AC, AF, AC_Hom/Het/Hemi per ALT, before repair."""
    tallies = allele_tallies(calls)
    totals = tallies.where(F.col("allele") == -1).select(
        *RECORD_KEY, "calls", "ns", "missing", "an")
    per_allele = tallies.where(F.col("allele") >= 0).select(
        *RECORD_KEY, "allele", "copies", "hom", "het", "hemi")
    recs = record_alleles(sites)
    # Second-largest allele count over REF and every ALT (absent alleles count 0).
    n_alts = distinct_records(sites).select(*RECORD_KEY, F.size(A.alt_list("alts")).alias("n_alts"))
    second = (per_allele.join(n_alts, RECORD_KEY)
              .where(F.col("allele") <= F.col("n_alts"))
              .groupBy(*RECORD_KEY)
              .agg(F.sort_array(F.collect_list("copies"), asc=False).alias("_counts"))
              .select(*RECORD_KEY, F.coalesce(F.get("_counts", 1), F.lit(0)).alias("second")))
    out = (recs.join(totals, RECORD_KEY, "left")
           .join(second, RECORD_KEY, "left")
           .join(per_allele.withColumnRenamed("allele", "alt_idx"), RECORD_KEY + ["alt_idx"], "left"))
    an = F.coalesce("an", F.lit(0))
    return out.select(
        *RECORD_KEY, "alt_idx",
        an.cast("int").alias("an"),
        F.coalesce("ns", F.lit(0)).cast("int").alias("ns"),
        F.when(F.coalesce("calls", F.lit(0)) > 0, F.col("missing") / F.col("calls"))
        .cast("double").alias("f_missing"),
        F.when(an > 0, F.coalesce("second", F.lit(0)) / an).cast("double").alias("maf"),
        F.coalesce("copies", F.lit(0)).cast("int").alias("ac"),
        F.when(an > 0, F.coalesce("copies", F.lit(0)) / an).cast("double").alias("af"),
        F.coalesce("hom", F.lit(0)).cast("int").alias("ac_hom"),
        F.coalesce("het", F.lit(0)).cast("int").alias("ac_het"),
        F.coalesce("hemi", F.lit(0)).cast("int").alias("ac_hemi"))


def exact_test(hom_ref: int, het: int, hom_alt: int) -> tuple[float | None, float | None]:
    """Exact Hardy-Weinberg and excess-heterozygosity p-values of one set of genotype counts; null without calls.

    With n calls and m copies of the rarer allele fixed, the chance of h heterozygotes follows from
    that of h - 2 by P(h) / P(h - 2) = 4 hom_minor hom_major / (h (h - 1)).
    """
    n, m = hom_ref + het + hom_alt, min(hom_ref, hom_alt) * 2 + het
    if not n:
        return None, None
    h = np.arange(m % 2, m + 1, 2.0)
    before = h[:-1]
    minor = (m - before) / 2
    steps = np.log(4 * minor * (n - before - minor) / ((before + 2) * (before + 1)))
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.exp(chance - chance.max())
    own = chance[het // 2]
    total = chance.sum()
    return min(1.0, chance[chance <= own * (1 + 1e-7)].sum() / total), min(1.0, chance[het // 2:].sum() / total)


def hwe_exact(counts: DataFrame) -> DataFrame:
    """Adds ``hwe`` and ``exc_het`` to rows with hom_ref, het and hom_alt; equal counts are tested once."""
    key = ["hom_ref", "het", "hom_alt"]

    @F.pandas_udf("hwe double, exc_het double")
    def test(hom_ref, het, hom_alt):
        import pandas as pd

        return pd.DataFrame([exact_test(*row) for row in zip(hom_ref, het, hom_alt)], columns=["hwe", "exc_het"])

    tested = counts.select(*key).distinct().withColumn("_p", test(*key)).select(*key, "_p.hwe", "_p.exc_het")
    return counts.join(tested, key)


def hwe_tags(sites: DataFrame, calls: DataFrame) -> DataFrame:
    """Exact HWE and ExcHet p-values per record and ALT over full diploid calls."""
    c = parsed_calls(calls).where(F.col("a1").isNotNull() & F.col("a2").isNotNull())
    # Per record and allele: calls homozygous for it and calls carrying it once.
    entries = F.array_distinct(F.array("a1", "a2"))
    per_call = c.select(*RECORD_KEY, F.explode(entries).alias("allele"),
                        (F.col("a1") == F.col("a2")).alias("hom"))
    counts = (per_call.groupBy(*RECORD_KEY, "allele")
              .agg(F.count_if("hom").alias("hom_alt"), F.count_if(~F.col("hom")).alias("het")))
    full = c.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("n"))
    recs = record_alleles(sites).select(*RECORD_KEY, "alt_idx")
    joined = (recs.join(full, RECORD_KEY, "left")
              .join(counts.withColumnRenamed("allele", "alt_idx"), RECORD_KEY + ["alt_idx"], "left"))
    hom_alt = F.coalesce("hom_alt", F.lit(0)).cast("int")
    het = F.coalesce("het", F.lit(0)).cast("int")
    n = F.coalesce("n", F.lit(0)).cast("int")
    hom_ref = n - hom_alt - het
    out = joined.select(*RECORD_KEY, "alt_idx", hom_ref.alias("hom_ref"), het.alias("het"), hom_alt.alias("hom_alt"))
    return hwe_exact(out).select(*RECORD_KEY, "alt_idx", "hom_ref", "het", "hom_alt", "hwe", "exc_het")


def allele_fractions(calls: DataFrame) -> DataFrame:
    """Per call and ALT: VAF from AD, and VAF1 for all ALTs together."""
    ad = F.transform(A.int_list("ad"), lambda x: F.coalesce(x, F.lit(0)))
    n_alts = F.size(A.alt_list("alts"))
    c = calls.select(*RECORD_KEY, "sample", F.when(F.col("ad").isNotNull(), ad).alias("_ad"),
                     n_alts.alias("_n"))
    s = F.aggregate("_ad", F.lit(0).cast("long"), lambda acc, x: acc + x)
    ok = F.col("_ad").isNotNull() & (F.size("_ad") == F.col("_n") + 1) & (s > 0)
    exploded = c.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("alt_idx"))
    return exploded.select(
        *RECORD_KEY, "sample", F.col("alt_idx").cast("int").alias("alt_idx"),
        F.when(ok, F.get("_ad", F.col("alt_idx")) / s).cast("double").alias("vaf"),
        F.when(ok, (s - F.get("_ad", 0)) / s).cast("double").alias("vaf1"))


def repaired_genotypes(calls: DataFrame) -> DataFrame:
    """Calls with unphased './N' rewritten to '0/N'; adds ``repaired`` and text ``gt_out``."""
    c = parsed_calls(calls)
    fix = (~F.col("phased")) & F.col("a1").isNull() & F.col("a2").isNotNull()
    return (c.withColumn("repaired", fix)
            .withColumn("a1", F.when(fix, F.lit(0)).otherwise(F.col("a1")))
            .withColumn("gt_out", A.gt_text("a1", "a2", "phased")))


def repair_half_calls(calls: DataFrame) -> DataFrame:
    """One row per call with the repaired GT text and whether it changed."""
    return repaired_genotypes(calls).select(*RECORD_KEY, "sample", F.col("gt_out").alias("gt"),
                                            "repaired")


def validate_cohort_vcf(sites: DataFrame, calls: DataFrame) -> DataFrame:
    """Per batch: sites, samples, calls and counts of each consistency failure."""
    site_keys = sites.select(*RECORD_KEY).distinct()
    c = parsed_calls(calls)
    n = F.size(A.alt_list("alts")) + 1
    checks = c.select(
        *RECORD_KEY, "sample",
        (F.exists(F.array("a1", "a2"), lambda a: a.isNotNull() & ((a < 0) | (a > n - 1))))
        .alias("bad_allele"),
        (F.col("pl").isNotNull() & (F.size(F.split("pl", ",")) != n * (n + 1) / 2)).alias("bad_pl"),
        (F.col("ad").isNotNull() & (F.size(F.split("ad", ",")) != n)).alias("bad_ad"))
    flagged = checks.join(site_keys.withColumn("_site", F.lit(True)), RECORD_KEY, "left")
    per_batch_calls = flagged.groupBy("batch").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("sample").alias("samples"),
        F.count_if(F.col("_site").isNull()).alias("orphan_calls"),
        F.count_if("bad_allele").alias("bad_alleles"),
        F.count_if("bad_pl").alias("bad_pl"),
        F.count_if("bad_ad").alias("bad_ad"))
    matched = (flagged.where(F.col("_site")).select(*RECORD_KEY, "sample").distinct()
               .groupBy("batch").agg(F.count(F.lit(1)).alias("matched")))
    per_batch_sites = site_keys.groupBy("batch").agg(F.count(F.lit(1)).alias("sites"))
    out = (per_batch_sites.join(per_batch_calls, "batch", "full")
           .join(matched, "batch", "left"))
    z = F.lit(0)
    sites_n = F.coalesce("sites", z)
    samples_n = F.coalesce("samples", z)
    return out.select(
        "batch", sites_n.cast("long").alias("sites"), samples_n.cast("long").alias("samples"),
        F.coalesce("calls", z).cast("long").alias("calls"),
        (sites_n * samples_n - F.coalesce("matched", z)).cast("long").alias("missing_calls"),
        F.coalesce("orphan_calls", z).cast("long").alias("orphan_calls"),
        F.coalesce("bad_alleles", z).cast("long").alias("bad_alleles"),
        F.coalesce("bad_pl", z).cast("long").alias("bad_pl"),
        F.coalesce("bad_ad", z).cast("long").alias("bad_ad"))


def calls_in_region(calls: DataFrame, contig: str, start: int, end: int) -> DataFrame:
    """Every call whose record span [pos, pos + len(ref) - 1] overlaps contig:start-end."""
    hit = calls.where((F.col("contig") == contig) & (F.col("pos") <= end)
                      & (F.col("pos") + F.length("ref") - 1 >= start))
    return parsed_calls(hit).select(*RECORD_KEY, "sample",
                                    A.gt_text("a1", "a2", "phased").alias("gt"))


def pooled_allele_counts(sites: DataFrame, calls: DataFrame) -> DataFrame:
    """Cohort-wide AC, AN and AF per allele (contig, pos, ref, alt) pooled over batches."""
    tallies = allele_tallies(calls)
    an = tallies.where(F.col("allele") == -1).select(*RECORD_KEY, F.col("an").alias("rec_an"))
    ac = tallies.where(F.col("allele") >= 1).select(
        *RECORD_KEY, F.col("allele").alias("alt_idx"), F.col("copies").alias("rec_ac"))
    recs = (record_alleles(sites)
            .where((F.col("alt") != "*") & ~F.col("alt").startswith("<"))
            .select(*RECORD_KEY, "alt_idx", "alt"))
    per_record = (recs.join(an, RECORD_KEY, "left").join(ac, RECORD_KEY + ["alt_idx"], "left"))
    pooled = per_record.groupBy("contig", "pos", "ref", "alt").agg(
        F.count_distinct("batch").alias("batches"),
        F.sum(F.coalesce("rec_ac", F.lit(0))).cast("long").alias("ac"),
        F.sum(F.coalesce("rec_an", F.lit(0))).cast("long").alias("an"))
    return pooled.withColumn("af", F.when(F.col("an") > 0, F.col("ac") / F.col("an"))
                             .cast("double"))


EM_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()), T.StructField("contig", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("ref", T.StringType()),
    T.StructField("alt", T.StringType()), T.StructField("calls", T.LongType()),
    T.StructField("af_ml", T.DoubleType())])


def _em_group(pdf):
    import numpy as np
    import pandas as pd
    key = pdf.iloc[0]
    ok = pdf["l0"].notna()
    lk = pdf.loc[ok, ["l0", "l1", "l2"]].to_numpy(dtype="float64")
    calls = int(lk.shape[0])
    af = None
    if calls:
        # Samples with equal likelihoods move the frequency alike, so each triple is worked out once.
        triples, times = np.unique(lk, axis=0, return_counts=True)
        groups = [(*triple, n) for triple, n in zip(triples.tolist(), times.tolist())]
        f, change = 0.5, 1.0
        while change >= 1e-10:
            copies = seen = 0.0
            for l0, l1, l2, n in groups:
                het, hom = 2 * f * (1 - f) * l1, f * f * l2
                total = (1 - f) ** 2 * l0 + het + hom
                if total > 0:
                    copies += n * (het + 2 * hom) / total
                    seen += n
            if not seen:
                break
            change = abs(copies / (2 * seen) - f)
            f = copies / (2 * seen)
        af = f
    return pd.DataFrame([{"batch": key["batch"], "contig": key["contig"], "pos": int(key["pos"]),
                          "ref": key["ref"], "alt": key["alts"], "calls": calls, "af_ml": af}])


def allele_frequency_em(calls: DataFrame) -> DataFrame:
    """Maximum-likelihood ALT frequency per biallelic record by EM over genotype likelihoods.

    Likelihoods are computed on the JVM; only three doubles per call travel to
    the Python worker, grouped by record (at most one row per sample of the batch).
    """
    pl = A.int_list("pl")
    usable = (F.col("pl").isNotNull() & (F.size(pl) == 3)
              & ~F.exists(pl, lambda x: x.isNull()))
    c = (calls.where(F.size(A.alt_list("alts")) == 1)
         .select(*RECORD_KEY,
                 *[F.when(usable, F.pow(F.lit(10.0), -F.get(pl, i) / 10.0)).alias(f"l{i}")
                   for i in range(3)]))
    return c.groupBy(*RECORD_KEY).applyInPandas(_em_group, EM_SCHEMA)


def merge_batches(sites: DataFrame, calls: DataFrame) -> DataFrame:
    """The joint-called records of all batches as one cohort: one row per position, batch and sample with a call.

    Records at one position share the longest REF; each ALT gets the bases that its own REF lacks,
    so every call spells the same bases as before.  ALTs are ordered by copies over all calls.  A
    sample whose calls at one position differ gets './.'.
    """
    place = ["contig", "pos"]
    records = sites.select(*RECORD_KEY).unionByName(calls.select(*RECORD_KEY)).distinct()
    refs = records.groupBy(*place).agg(F.max(F.struct(F.length("ref").alias("n"), F.upper("ref").alias("ref")))["ref"].alias("m_ref"))
    alleles = (records.join(refs, place).select("*", F.posexplode(A.alt_list(F.upper("alts"))).alias("i", "alt"))
               .withColumn("allele", F.col("i") + 1)
               .withColumn("alt", F.when(F.col("alt").startswith("<") | (F.col("alt") == "*"), F.col("alt")).otherwise(
                   F.concat("alt", F.substring("m_ref", F.length("ref") + 1, F.length("m_ref"))))))
    parsed = parsed_calls(calls)
    copies = (parsed.select(*RECORD_KEY, F.explode(F.array("a1", "a2")).alias("allele")).where("allele > 0")
              .groupBy(*RECORD_KEY, "allele").agg(F.count("*").alias("copies")))
    ordered = (alleles.join(copies, [*RECORD_KEY, "allele"], "left").groupBy(*place, "alt")
               .agg((-F.sum(F.coalesce("copies", F.lit(0)))).alias("order"))
               .groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("order", "alt")))["alt"].alias("m_alts")))
    numbers = (alleles.join(ordered, place).groupBy(*RECORD_KEY, "m_ref", "m_alts")
               .agg(F.array_sort(F.collect_list(F.struct("allele", F.array_position("m_alts", F.col("alt")).alias("to"))))["to"].alias("to")))
    new = lambda a: F.when(a == 0, F.lit(0)).otherwise(F.get("to", a - 1)).cast("int")
    gt = A.gt_text(new(F.col("a1")), new(F.col("a2")), F.col("gt").contains("|"))
    return (parsed.join(numbers, RECORD_KEY).groupBy(*place, F.col("m_ref").alias("ref"), F.array_join("m_alts", ",").alias("alts"), "batch", "sample")
            .agg(F.collect_set(gt).alias("gts"))
            .select(*place, "ref", "alts", "batch", "sample", F.when(F.size("gts") == 1, F.get("gts", F.lit(0))).otherwise("./.").alias("gt")))
