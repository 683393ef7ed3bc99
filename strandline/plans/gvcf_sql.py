"""Reference SQL (DuckDB dialect) stating what the gVCF and manifest jobs return."""

from __future__ import annotations

_BAND = """CASE WHEN gq IS NULL THEN NULL WHEN gq < 60 THEN gq WHEN gq < 70 THEN 60 WHEN gq < 80 THEN 70
                WHEN gq < 90 THEN 80 WHEN gq < 99 THEN 90 ELSE 99 END"""

REFERENCE_BLOCKS = f"""WITH r AS (SELECT DISTINCT * FROM gvcf_records),
b AS (SELECT *, alts = '<NON_REF>' AS blk, {_BAND} AS band FROM r),
l AS (SELECT *, lag(blk) OVER w AS pb, lag(band) OVER w AS pband, lag("end") OVER w AS pend
      FROM b WINDOW w AS (PARTITION BY batch, sample, contig ORDER BY pos, "end", alts, ref)),
j AS (SELECT *, (blk AND pb IS NOT NULL AND pb AND pband IS NOT DISTINCT FROM band AND pos = pend + 1) AS joins FROM l),
g AS (SELECT *, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (PARTITION BY batch, sample, contig ORDER BY pos, "end", alts, ref) AS grp FROM j)
SELECT batch, sample, contig, min(pos) AS pos, max("end") AS "end",
       CASE WHEN bool_or(blk) THEN 'block' ELSE 'variant' END AS kind, min(gq)::INT AS gq, min(min_dp)::INT AS min_dp
FROM g GROUP BY batch, sample, contig, grp"""

GVCF_COVERAGE_GAPS = """WITH r AS (SELECT DISTINCT batch, sample, contig, pos, "end" FROM gvcf_records WHERE "end" >= pos),
samples AS (SELECT DISTINCT batch, sample FROM gvcf_records),
allpos AS (SELECT s.batch, s.sample, c.contig, unnest(range(1, c.length + 1)) AS p FROM samples s CROSS JOIN contig_index c),
cov AS (SELECT DISTINCT batch, sample, contig, unnest(range(pos, "end" + 1)) AS p FROM r),
gap AS (SELECT a.* FROM allpos a ANTI JOIN cov c USING (batch, sample, contig, p)),
g AS (SELECT *, p - row_number() OVER (PARTITION BY batch, sample, contig ORDER BY p) AS grp FROM gap)
SELECT batch, sample, contig, min(p) AS start, max(p) AS "end", (max(p) - min(p) + 1)::BIGINT AS length
FROM g GROUP BY batch, sample, contig, grp"""

INGEST_GVCFS = """WITH r AS (SELECT DISTINCT * FROM gvcf_records),
v AS (SELECT r.*, c.length AS clen, len(string_split(alts, ',')) + 1 AS n,
             list_bool_or(list_transform(string_split(alts, ','), lambda a: a <> '<NON_REF>')) AS is_var
      FROM r JOIN contig_index c USING (contig)),
w AS (SELECT *, NOT (pos < 1 OR "end" < pos OR "end" > clen OR len(regexp_split_to_array(gt, '[/|]')) <> 2
                     OR (pl IS NOT NULL AND len(string_split(pl, ',')) <> n * (n + 1) // 2)) AS ok FROM v),
cnt AS (SELECT batch, sample, contig, count(*) AS records, count_if(ok AND is_var) AS variant_records,
               count_if(ok AND NOT is_var) AS block_records, count_if(NOT ok) AS invalid_records
        FROM w GROUP BY ALL HAVING count_if(ok) > 0),
cov AS (SELECT batch, sample, contig, count(DISTINCT p) AS covered
        FROM (SELECT batch, sample, contig, unnest(range(pos, "end" + 1)) AS p FROM w WHERE ok) GROUP BY ALL)
SELECT c.batch, c.sample, c.contig, c.records::BIGINT AS records, c.variant_records::BIGINT AS variant_records,
       c.block_records::BIGINT AS block_records, c.invalid_records::BIGINT AS invalid_records,
       coalesce(v.covered, 0)::BIGINT AS covered_bases
FROM cnt c LEFT JOIN cov v USING (batch, sample, contig)"""

DISCOVER_ALLELES = """WITH r AS (SELECT DISTINCT * FROM gvcf_records),
x0 AS (SELECT *, string_split(alts, ',') AS al,
              list_transform(string_split(pl, ','), lambda v: TRY_CAST(NULLIF(v, '.') AS INTEGER)) AS pll,
              list_transform(regexp_split_to_array(gt, '[/|]'), lambda v: TRY_CAST(NULLIF(v, '.') AS INTEGER)) AS g
       FROM r),
x1 AS (SELECT *, unnest(range(1, len(al) + 1)) AS i FROM x0),
x2 AS (SELECT *, al[i] AS alt, len(al) + 1 AS n FROM x1),
x3 AS (SELECT *, flatten(list_transform(range(0, n), lambda k: list_transform(range(0, k + 1), lambda j: [j, k, pll[k * (k + 1) // 2 + j + 1]]))) AS gts
       FROM x2 WHERE alt <> '<NON_REF>'),
x4 AS (SELECT batch, contig, pos, ref, alt, sample, len(list_filter(g, lambda a: a = i)) AS copies,
              CASE WHEN pl IS NOT NULL THEN
                list_min(list_transform(list_filter(gts, lambda t: t[1] <> i AND t[2] <> i), lambda t: t[3]))
                - list_min(list_transform(list_filter(gts, lambda t: t[1] = i OR t[2] = i), lambda t: t[3])) END AS aq
       FROM x3),
ps AS (SELECT batch, contig, pos, ref, alt, sample, sum(copies) AS copies, max(aq) AS aq FROM x4 GROUP BY ALL)
SELECT batch, contig, pos, ref, alt, count(*)::BIGINT AS samples, sum(copies)::BIGINT AS copies, max(aq)::INT AS max_aq,
       count_if(aq >= 40)::BIGINT AS aq40_samples, coalesce(max(aq) >= 70, false) OR count_if(aq >= 40) >= 2 AS kept
FROM ps GROUP BY ALL"""

RESOLVE_SAMPLE_MANIFEST = """WITH m AS (SELECT *, upper(trim(sample, ' \t\r\n')) AS s FROM sample_manifest),
v AS (SELECT * FROM m WHERE s IS NOT NULL AND length(s) > 0
      AND NOT (stage IN ('raw', 'clean', 'bam', 'gvcf') AND path2 IS NULL)),
k AS (SELECT *, row_number() OVER (PARTITION BY batch, s, stage ORDER BY submitted_at DESC, entry_id DESC) AS rn,
             count(*) OVER (PARTITION BY batch, s, stage) AS n FROM v)
SELECT batch, s AS sample, stage, entry_id, path1, path2, submitted_at, n::BIGINT AS submissions FROM k WHERE rn = 1"""
