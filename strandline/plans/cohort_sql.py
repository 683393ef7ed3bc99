"""Reference SQL (DuckDB dialect) stating what the cohort jobs return.

Each constant is one SELECT over the cohort tables registered as views under
their table names.  The statements describe results independently of the
Spark plans: ALT kinds come from a Hamming count of equal-length alleles and
the exact test from log-gamma, so the tests compare two derivations.
"""

from __future__ import annotations


def _kind(r: str, a: str) -> str:
    ur, ua = f"upper({r})", f"upper({a})"
    hamming = (f"len(list_filter(range(1, length({ur}) + 1), "
               f"lambda i: substr({ur}, i, 1) <> substr({ua}, i, 1)))")
    return (f"CASE WHEN {ua} = '*' THEN 'overlap' "
            f"WHEN starts_with({a}, '<') OR NOT regexp_full_match({ua}, '[ACGTN]+') THEN 'other' "
            f"WHEN {ua} = {ur} THEN 'ref' "
            f"WHEN length({ua}) <> length({ur}) THEN 'indel' "
            f"WHEN {hamming} = 1 THEN 'snp' ELSE 'mnp' END")


def _change(r: str, a: str) -> str:
    ur, ua = f"upper({r})", f"upper({a})"
    first = (f"list_filter(range(1, length({ur}) + 1), "
             f"lambda i: substr({ur}, i, 1) <> substr({ua}, i, 1))[1]")
    return f"substr({ur}, {first}, 1) || '>' || substr({ua}, {first}, 1)"


_KEY = "batch, contig, pos, ref, alts"

# Distinct records, their ALTs with kinds, and set membership.
_BASE = f"""
recs AS (SELECT DISTINCT * FROM cohort_sites),
alle0 AS (SELECT *, unnest(range(1, len(string_split(alts, ',')) + 1)) AS alt_idx FROM recs),
alle AS (SELECT *, string_split(alts, ',')[alt_idx] AS alt FROM alle0),
kinded AS (SELECT *, {_kind('ref', 'alt')} AS kind FROM alle),
typed AS (SELECT *, CASE WHEN kind = 'snp' THEN {_change('ref', 'alt')} END AS change FROM kinded),
flags AS (SELECT {_KEY}, bool_or(kind = 'indel') AS has_indel, bool_or(kind = 'snp') AS has_snp
          FROM typed GROUP BY ALL),
members AS (SELECT {_KEY}, 'snp' AS vset FROM flags WHERE NOT has_indel
            UNION ALL SELECT {_KEY}, 'indel' AS vset FROM flags WHERE NOT has_snp),
set_alleles AS (SELECT m.vset, t.* FROM members m JOIN typed t USING (batch, contig, pos, ref, alts)),
set_recs AS (SELECT m.vset, r.* FROM members m JOIN recs r USING (batch, contig, pos, ref, alts))
"""

# Parsed genotypes of the calls.
_CALLS = """
pc0 AS (SELECT *, regexp_split_to_array(gt, '[/|]') AS g FROM cohort_calls),
pc AS (SELECT *, TRY_CAST(NULLIF(g[1], '.') AS INTEGER) AS a1,
              TRY_CAST(NULLIF(g[2], '.') AS INTEGER) AS a2 FROM pc0),
rec_an AS (SELECT batch, contig, pos, ref, alts,
                  sum((a1 IS NOT NULL)::INT + (a2 IS NOT NULL)::INT) AS an,
                  count_if(a1 IS NOT NULL OR a2 IS NOT NULL) AS ns,
                  count(*) AS calls, count_if(a1 IS NULL AND a2 IS NULL) AS missing
           FROM pc GROUP BY ALL)
"""

CLASSIFY_VARIANTS = f"""WITH {_BASE}
SELECT batch, contig, pos, ref, alts, alt_idx::INT AS alt_idx, alt, kind FROM typed"""

SNP_SET = f"""WITH {_BASE}
SELECT r.batch, r.contig, r.pos, r.ref, r.alts, r.qual, r."filter" FROM set_recs r WHERE vset = 'snp'"""

INDEL_SET = f"""WITH {_BASE}
SELECT r.batch, r.contig, r.pos, r.ref, r.alts, r.qual, r."filter" FROM set_recs r WHERE vset = 'indel'"""

_LISTED = """listed AS (SELECT DISTINCT trim(contig, ' \t\r\n') AS contig FROM contig_wanted
            WHERE contig IS NOT NULL AND length(trim(contig, ' \t\r\n')) > 0)"""

LOAD_CONTIGS = f"""WITH {_LISTED}
SELECT c.contig, c.contig_idx, c.length, (l.contig IS NOT NULL) AS listed
FROM contig_index c LEFT JOIN listed l ON c.contig = l.contig"""

_DENSITY = f"""{_BASE},
batches AS (SELECT DISTINCT batch FROM recs),
grid0 AS (SELECT b.batch, c.contig, c.contig_idx, c.length,
                 unnest(range(0, (c.length - 1) // 20000 + 1)) AS w
          FROM batches b, contig_index c),
grid AS (SELECT *, w * 20000 + 1 AS window_start, least((w + 1) * 20000, length) AS window_end FROM grid0),
cnt AS (SELECT batch, contig, (pos - 1) // 20000 AS w, count(*) AS snps FROM set_recs
        WHERE vset = 'snp' GROUP BY ALL),
density AS (SELECT g.batch, g.contig, g.w::INT AS "window", g.contig_idx, g.length,
                   g.window_start::BIGINT AS window_start, g.window_end::BIGINT AS window_end,
                   coalesce(c.snps, 0)::BIGINT AS snps
            FROM grid g LEFT JOIN cnt c ON g.batch = c.batch AND g.contig = c.contig AND g.w = c.w),
{_LISTED}
"""

SNP_DENSITY = f"""WITH {_DENSITY}
SELECT batch, contig, "window", window_start, window_end, snps FROM density"""

SELECT_CONTIGS = f"""WITH {_DENSITY}
SELECT batch, contig, "window", window_start, window_end, snps FROM density
WHERE contig IN (SELECT contig FROM listed)"""

DENSITY_TRACK = f"""WITH {_DENSITY}
SELECT batch, contig, "window", contig_idx, length AS contig_length, window_start, window_end, snps,
       snps * 1000.0 / (window_end - window_start + 1) AS snps_per_kb
FROM density WHERE contig IN (SELECT contig FROM listed)"""

_PER_ALLELE = f"""{_BASE}, {_CALLS},
per_alt AS (
  SELECT a.batch, a.contig, a.pos, a.ref, a.alts, a.alt_idx,
         sum(coalesce((c.a1 = a.alt_idx)::INT, 0) + coalesce((c.a2 = a.alt_idx)::INT, 0)) AS ac,
         sum(CASE WHEN c.a1 = c.a2 AND c.a1 = a.alt_idx THEN 2 ELSE 0 END) AS ac_hom,
         sum(CASE WHEN c.a1 IS NOT NULL AND c.a2 IS NOT NULL AND c.a1 <> c.a2
                  THEN (c.a1 = a.alt_idx)::INT + (c.a2 = a.alt_idx)::INT ELSE 0 END) AS ac_het,
         sum(CASE WHEN (c.a1 IS NULL) <> (c.a2 IS NULL)
                  THEN coalesce((c.a1 = a.alt_idx)::INT, 0) + coalesce((c.a2 = a.alt_idx)::INT, 0)
                  ELSE 0 END) AS ac_hemi
  FROM alle a LEFT JOIN pc c USING (batch, contig, pos, ref, alts)
  GROUP BY ALL)
"""

FILL_TAGS = f"""WITH {_PER_ALLELE},
nalt AS (SELECT {_KEY}, len(string_split(alts, ',')) AS n FROM recs),
idx AS (SELECT {_KEY}, unnest(range(0, n + 1)) AS j FROM nalt),
copies AS (SELECT i.batch, i.contig, i.pos, i.ref, i.alts, i.j,
                  sum(coalesce((c.a1 = i.j)::INT, 0) + coalesce((c.a2 = i.j)::INT, 0)) AS k
           FROM idx i LEFT JOIN pc c USING (batch, contig, pos, ref, alts) GROUP BY ALL),
second AS (SELECT {_KEY}, list_sort(list(k), 'DESC')[2] AS k2 FROM copies GROUP BY ALL)
SELECT p.batch, p.contig, p.pos, p.ref, p.alts, p.alt_idx::INT AS alt_idx,
       coalesce(r.an, 0)::INT AS an, coalesce(r.ns, 0)::INT AS ns,
       CASE WHEN r.calls > 0 THEN r.missing / r.calls END AS f_missing,
       CASE WHEN r.an > 0 THEN s.k2 / r.an END AS maf,
       p.ac::INT AS ac, CASE WHEN r.an > 0 THEN p.ac / r.an END AS af,
       p.ac_hom::INT AS ac_hom, p.ac_het::INT AS ac_het, p.ac_hemi::INT AS ac_hemi
FROM per_alt p LEFT JOIN rec_an r USING (batch, contig, pos, ref, alts)
LEFT JOIN second s USING (batch, contig, pos, ref, alts)"""

HWE_TAGS = f"""WITH {_BASE}, {_CALLS},
full_calls AS (SELECT * FROM pc WHERE a1 IS NOT NULL AND a2 IS NOT NULL),
z AS (SELECT a.batch, a.contig, a.pos, a.ref, a.alts, a.alt_idx,
             count_if(c.a1 = a.alt_idx AND c.a2 = a.alt_idx) AS hom_alt,
             count_if((c.a1 = a.alt_idx) <> (c.a2 = a.alt_idx)) AS het,
             count(c.a1)::BIGINT AS n
      FROM alle a LEFT JOIN full_calls c USING (batch, contig, pos, ref, alts) GROUP BY ALL),
z1 AS (SELECT * REPLACE (hom_alt::BIGINT AS hom_alt, het::BIGINT AS het) FROM z),
z2 AS (SELECT *, n - hom_alt - het AS hom_ref, least(2 * hom_alt + het, 2 * (n - hom_alt - het) + het) AS m FROM z1),
z3 AS (SELECT *, range(m % 2, m + 1, 2) AS hs FROM z2),
z4 AS (SELECT *, list_transform(hs, lambda h: exp(h * ln(2) - lgamma(n - h - (m - h) // 2 + 1)
                                              - lgamma(h + 1) - lgamma((m - h) // 2 + 1))) AS ps,
              exp(het * ln(2) - lgamma(n - het - (m - het) // 2 + 1) - lgamma(het + 1)
                  - lgamma((m - het) // 2 + 1)) AS p_obs FROM z3)
SELECT batch, contig, pos, ref, alts, alt_idx::INT AS alt_idx, hom_ref::INT AS hom_ref, het::INT AS het,
       hom_alt::INT AS hom_alt,
       CASE WHEN n > 0 THEN least(1.0, list_sum(list_filter(ps, lambda p: p <= p_obs * (1 + 1e-7))) / list_sum(ps)) END AS hwe,
       CASE WHEN n > 0 THEN least(1.0, list_sum(list_transform(list_zip(hs, ps), lambda x: CASE WHEN x[1] >= het THEN x[2] ELSE 0 END)) / list_sum(ps)) END AS exc_het
FROM z4"""

ALLELE_FRACTIONS = """WITH c0 AS (
  SELECT *, list_transform(string_split(ad, ','), lambda x: coalesce(TRY_CAST(NULLIF(x, '.') AS INTEGER), 0)) AS adl,
         len(string_split(alts, ',')) AS n FROM cohort_calls),
c1 AS (SELECT *, list_sum(adl) AS s, unnest(range(1, n + 1)) AS alt_idx FROM c0),
c2 AS (SELECT *, (ad IS NOT NULL AND len(adl) = n + 1 AND s > 0) AS ok FROM c1)
SELECT batch, contig, pos, ref, alts, sample, alt_idx::INT AS alt_idx,
       CASE WHEN ok THEN adl[alt_idx + 1] / s END AS vaf,
       CASE WHEN ok THEN (s - adl[1]) / s END AS vaf1
FROM c2"""

REPAIR_HALF_CALLS = f"""WITH {_CALLS},
r AS (SELECT *, (NOT phased AND a1 IS NULL AND a2 IS NOT NULL) AS repaired FROM pc)
SELECT batch, contig, pos, ref, alts, sample,
       coalesce(CASE WHEN repaired THEN 0 ELSE a1 END::VARCHAR, '.')
         || CASE WHEN phased THEN '|' ELSE '/' END || coalesce(a2::VARCHAR, '.') AS gt,
       repaired
FROM r"""

VALIDATE_COHORT_VCF = f"""WITH {_CALLS},
sites AS (SELECT DISTINCT {_KEY} FROM cohort_sites),
batches AS (SELECT batch FROM sites UNION SELECT batch FROM cohort_calls),
s1 AS (SELECT batch, count(*) AS n FROM sites GROUP BY batch),
smp AS (SELECT batch, count(DISTINCT sample) AS n FROM cohort_calls GROUP BY batch),
chk AS (SELECT c.*, len(string_split(c.alts, ',')) + 1 AS na,
               EXISTS (SELECT 1 FROM sites s WHERE s.batch = c.batch AND s.contig = c.contig
                       AND s.pos = c.pos AND s.ref = c.ref AND s.alts = c.alts) AS has_site
        FROM pc c),
agg AS (SELECT batch, count(*) AS calls, count_if(NOT has_site) AS orphan_calls,
               count_if((a1 IS NOT NULL AND (a1 < 0 OR a1 > na - 1)) OR (a2 IS NOT NULL AND (a2 < 0 OR a2 > na - 1))) AS bad_alleles,
               count_if(pl IS NOT NULL AND len(string_split(pl, ',')) <> na * (na + 1) // 2) AS bad_pl,
               count_if(ad IS NOT NULL AND len(string_split(ad, ',')) <> na) AS bad_ad
        FROM chk GROUP BY batch),
matched AS (SELECT batch, count(*) AS n FROM (SELECT DISTINCT batch, contig, pos, ref, alts, sample FROM chk WHERE has_site) GROUP BY batch)
SELECT b.batch, coalesce(s1.n, 0)::BIGINT AS sites, coalesce(smp.n, 0)::BIGINT AS samples,
       coalesce(agg.calls, 0)::BIGINT AS calls,
       (coalesce(s1.n, 0) * coalesce(smp.n, 0) - coalesce(matched.n, 0))::BIGINT AS missing_calls,
       coalesce(agg.orphan_calls, 0)::BIGINT AS orphan_calls, coalesce(agg.bad_alleles, 0)::BIGINT AS bad_alleles,
       coalesce(agg.bad_pl, 0)::BIGINT AS bad_pl, coalesce(agg.bad_ad, 0)::BIGINT AS bad_ad
FROM batches b LEFT JOIN s1 USING (batch) LEFT JOIN smp USING (batch) LEFT JOIN agg USING (batch)
LEFT JOIN matched USING (batch)"""

CALLS_IN_REGION = f"""WITH {_CALLS}
SELECT batch, contig, pos, ref, alts, sample,
       coalesce(a1::VARCHAR, '.') || CASE WHEN phased THEN '|' ELSE '/' END || coalesce(a2::VARCHAR, '.') AS gt
FROM pc WHERE contig = 'chr1' AND pos <= 400000 AND pos + length(ref) - 1 >= 200001"""

POOLED_ALLELE_COUNTS = f"""WITH {_PER_ALLELE}
SELECT p.contig, p.pos, p.ref, a.alt, count(DISTINCT p.batch)::BIGINT AS batches,
       sum(p.ac)::BIGINT AS ac, sum(coalesce(r.an, 0))::BIGINT AS an,
       CASE WHEN sum(coalesce(r.an, 0)) > 0 THEN sum(p.ac) / sum(coalesce(r.an, 0)) END AS af
FROM per_alt p JOIN alle a USING (batch, contig, pos, ref, alts, alt_idx)
LEFT JOIN rec_an r USING (batch, contig, pos, ref, alts)
WHERE a.alt <> '*' AND NOT starts_with(a.alt, '<')
GROUP BY p.contig, p.pos, p.ref, a.alt"""

VARIANT_SUMMARY = f"""WITH {_BASE},
per_rec AS (SELECT vset, {_KEY}, bool_or(kind = 'snp') AS s, bool_or(kind = 'mnp') AS mn,
                   bool_or(kind = 'indel') AS i, bool_or(kind = 'other') AS o,
                   count_if(kind <> 'overlap') AS non_star, bool_and(kind = 'snp' OR kind = 'overlap') AS all_snp
            FROM set_alleles GROUP BY ALL),
smp AS (SELECT batch, count(DISTINCT sample) AS n FROM cohort_calls GROUP BY batch)
SELECT p.batch, p.vset AS "set", coalesce(any_value(smp.n), 0)::BIGINT AS samples, count(*)::BIGINT AS records,
       count_if(NOT (s OR mn OR i OR o))::BIGINT AS no_alts, count_if(s)::BIGINT AS snps,
       count_if(mn)::BIGINT AS mnps, count_if(i)::BIGINT AS indels, count_if(o)::BIGINT AS others,
       count_if(non_star >= 2)::BIGINT AS multiallelic,
       count_if(non_star >= 2 AND all_snp)::BIGINT AS multiallelic_snps
FROM per_rec p LEFT JOIN smp USING (batch) GROUP BY p.batch, p.vset"""

_TS = "change IN ('A>G', 'G>A', 'C>T', 'T>C')"

TS_TV = f"""WITH {_BASE},
a AS (SELECT batch, vset, count_if(kind = 'snp' AND {_TS}) AS ts, count_if(kind = 'snp' AND NOT {_TS}) AS tv,
             count_if(kind = 'snp' AND {_TS} AND alt_idx = 1) AS ts_1st,
             count_if(kind = 'snp' AND NOT {_TS} AND alt_idx = 1) AS tv_1st
      FROM set_alleles GROUP BY ALL)
SELECT batch, vset AS "set", ts::BIGINT AS ts, tv::BIGINT AS tv, CASE WHEN tv > 0 THEN ts / tv END AS ts_tv,
       ts_1st::BIGINT AS ts_1st, tv_1st::BIGINT AS tv_1st FROM a"""

_COUNTED = f"""{_PER_ALLELE},
counted AS (SELECT s.*, coalesce(p.ac, 0) AS ac, coalesce(r.an, 0) AS an
            FROM set_alleles s JOIN per_alt p USING (batch, contig, pos, ref, alts, alt_idx)
            LEFT JOIN rec_an r USING (batch, contig, pos, ref, alts))
"""

_KIND_COUNTS = f"""count_if(kind = 'snp')::BIGINT AS snps, count_if(kind = 'snp' AND {_TS})::BIGINT AS ts,
       count_if(kind = 'snp' AND NOT {_TS})::BIGINT AS tv, count_if(kind = 'indel')::BIGINT AS indels"""

SINGLETON_STATS = f"""WITH {_COUNTED}
SELECT batch, vset AS "set", count_if(kind = 'snp' AND ac = 1)::BIGINT AS snps,
       count_if(kind = 'snp' AND ac = 1 AND {_TS})::BIGINT AS ts,
       count_if(kind = 'snp' AND ac = 1 AND NOT {_TS})::BIGINT AS tv,
       count_if(kind = 'indel' AND ac = 1)::BIGINT AS indels
FROM counted GROUP BY ALL"""

AF_SPECTRUM = f"""WITH {_COUNTED}
SELECT batch, vset AS "set", least(floor(100 * ac / an), 99)::INT AS af_bin, {_KIND_COUNTS}
FROM counted WHERE an > 0 AND kind IN ('snp', 'indel') GROUP BY ALL"""

QUAL_SPECTRUM = f"""WITH {_BASE}
SELECT batch, vset AS "set", floor(qual)::BIGINT AS qual_bin, {_KIND_COUNTS}
FROM set_alleles WHERE kind IN ('snp', 'indel') GROUP BY ALL"""

INDEL_LENGTHS = f"""WITH {_BASE}
SELECT batch, vset AS "set", greatest(-60, least(60, length(alt) - length(ref)))::INT AS length,
       count(*)::BIGINT AS alleles
FROM set_alleles WHERE kind = 'indel' GROUP BY ALL"""

SUBSTITUTION_TYPES = f"""WITH {_BASE},
changes AS (SELECT unnest(['A>C', 'A>G', 'A>T', 'C>A', 'C>G', 'C>T', 'G>A', 'G>C', 'G>T', 'T>A', 'T>C', 'T>G']) AS change),
present AS (SELECT DISTINCT batch, vset FROM set_recs),
cnt AS (SELECT batch, vset, change, count(*) AS n FROM set_alleles WHERE kind = 'snp' GROUP BY ALL)
SELECT p.batch, p.vset AS "set", c.change, coalesce(cnt.n, 0)::BIGINT AS alleles
FROM present p CROSS JOIN changes c LEFT JOIN cnt ON cnt.batch = p.batch AND cnt.vset = p.vset AND cnt.change = c.change"""

SITE_DEPTH_HISTOGRAM = f"""WITH {_BASE}
SELECT batch, vset AS "set", least(dp, 500)::INT AS dp_bin, count(*)::BIGINT AS records
FROM set_recs WHERE dp IS NOT NULL GROUP BY ALL"""

COHORT_VARIANT_RELEASE = f"""WITH {_PER_ALLELE},
rep AS (SELECT {_KEY}, count_if(NOT phased AND a1 IS NULL AND a2 IS NOT NULL) AS repaired FROM pc GROUP BY ALL),
acs AS (SELECT {_KEY}, string_agg(ac::VARCHAR, ',' ORDER BY alt_idx) AS ac FROM per_alt GROUP BY ALL)
SELECT m.batch, m.vset AS "set", m.contig, m.pos, m.ref, m.alts, coalesce(r.an, 0)::INT AS an, a.ac,
       coalesce(r.ns, 0)::INT AS ns, coalesce(rep.repaired, 0)::INT AS repaired
FROM members m JOIN acs a USING (batch, contig, pos, ref, alts)
LEFT JOIN rec_an r USING (batch, contig, pos, ref, alts) LEFT JOIN rep USING (batch, contig, pos, ref, alts)"""
