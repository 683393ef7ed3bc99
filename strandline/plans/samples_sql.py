"""What the sample checks compute, as DuckDB statements over the stored tables."""

from strandline.plans.cohort_sql import CLASSIFY_VARIANTS, INDEL_SET, SNP_SET

_CALLS = """c AS (SELECT *, try_cast(regexp_extract(gt, '^([0-9]+)', 1) AS INT) AS r1, try_cast(regexp_extract(gt, '([0-9]+)$', 1) AS INT) AS a2,
  CASE WHEN NOT phased AND gt LIKE './%' AND gt <> './.' THEN 0 ELSE try_cast(regexp_extract(gt, '^([0-9]+)', 1) AS INT) END AS a1 FROM cohort_calls)"""

SAMPLE_VARIANT_STATS = f"""WITH {_CALLS},
s AS (SELECT 'snp' AS set, batch, contig, pos, ref, alts FROM ({SNP_SET}) UNION ALL
      SELECT 'indel', batch, contig, pos, ref, alts FROM ({INDEL_SET})),
k AS (SELECT batch, contig, pos, ref, alts, alt_idx, kind FROM ({CLASSIFY_VARIANTS})),
d AS (SELECT DISTINCT ref, alts, alt_idx, upper(ref) AS r, upper(split_part(alts, ',', alt_idx)) AS a FROM k WHERE kind = 'snp'),
t AS (SELECT ref, alts, alt_idx, max(substr(r, i, 1) || substr(a, i, 1)) AS change FROM d, range(1, 2000) g(i)
      WHERE i <= length(r) AND substr(r, i, 1) <> substr(a, i, 1) GROUP BY ALL),
al AS (SELECT batch, contig, pos, ref, alts, sample, unnest([a1, a2]) AS allele FROM c),
one AS (SELECT batch, contig, pos, ref, alts, allele, min(sample) AS sample FROM al WHERE allele > 0 GROUP BY ALL HAVING count(*) = 1),
alone AS (SELECT batch, contig, pos, ref, alts, sample, count(*) AS n FROM one GROUP BY ALL),
x AS (SELECT s.set, c.*, t1.change AS c1, t2.change AS c2, coalesce(alone.n, 0) AS n FROM s JOIN c USING (batch, contig, pos, ref, alts)
      LEFT JOIN t t1 ON t1.ref = c.ref AND t1.alts = c.alts AND t1.alt_idx = c.a1 AND c.a2 IS NOT NULL
      LEFT JOIN t t2 ON t2.ref = c.ref AND t2.alts = c.alts AND t2.alt_idx = c.a2 AND c.a1 IS NOT NULL
      LEFT JOIN alone ON alone.batch = c.batch AND alone.contig = c.contig AND alone.pos = c.pos AND alone.ref = c.ref
        AND alone.alts = c.alts AND alone.sample = c.sample)
SELECT batch, set, sample, count_if(a1 = 0 AND a2 = 0)::BIGINT AS hom_ref, count_if(a1 <> a2)::BIGINT AS het,
  count_if(a1 = a2 AND a1 > 0)::BIGINT AS hom_alt, count_if(a1 IS NULL OR a2 IS NULL)::BIGINT AS missing,
  count_if(coalesce(c1 IN ('AG', 'GA', 'CT', 'TC'), false) OR coalesce(c2 IN ('AG', 'GA', 'CT', 'TC'), false))::BIGINT AS ts,
  count_if(coalesce(c1 NOT IN ('AG', 'GA', 'CT', 'TC'), false) OR coalesce(c2 NOT IN ('AG', 'GA', 'CT', 'TC'), false))::BIGINT AS tv,
  sum(n)::BIGINT AS singletons, avg(dp) AS mean_depth FROM x GROUP BY ALL"""

_SNPS = f"""{_CALLS}, k AS (SELECT batch, contig, pos, ref, alts FROM ({CLASSIFY_VARIANTS})
  WHERE kind = 'snp' AND alts NOT LIKE '%,%' AND contig NOT IN ('chrX', 'chrY', 'chrM')),
g AS (SELECT batch, contig, pos, ref, alts, sample, r1 + a2 AS g FROM c JOIN k USING (batch, contig, pos, ref, alts) WHERE r1 + a2 IS NOT NULL)"""

SAMPLE_RELATEDNESS = f"""WITH {_SNPS}, s AS (SELECT DISTINCT batch, sample FROM cohort_calls),
p AS (SELECT a.batch, a.sample AS sample1, b.sample AS sample2 FROM s a JOIN s b ON a.batch = b.batch AND a.sample < b.sample),
m AS (SELECT a.batch, a.sample AS sample1, b.sample AS sample2, count(*) AS sites, count_if(a.g = 1) AS het1, count_if(b.g = 1) AS het2,
      count_if(a.g = 1 AND b.g = 1) AS het_both, count_if(abs(a.g - b.g) = 2) AS opposite
      FROM g a JOIN g b USING (batch, contig, pos, ref, alts) WHERE a.sample < b.sample GROUP BY ALL)
SELECT batch, sample1, sample2, coalesce(sites, 0)::BIGINT AS sites, coalesce(het1, 0)::BIGINT AS het1, coalesce(het2, 0)::BIGINT AS het2,
  coalesce(het_both, 0)::BIGINT AS het_both, coalesce(opposite, 0)::BIGINT AS opposite,
  (het_both - 2 * opposite) / nullif(het1 + het2, 0)::DOUBLE AS kinship FROM p LEFT JOIN m USING (batch, sample1, sample2)"""

_NAME = r"upper(regexp_replace(sample, '^\s+|\s+$', '', 'g'))"

COHORT_RUN_REPORT = f"""WITH m AS (SELECT batch, {_NAME} AS sample, list(DISTINCT stage) AS st FROM sample_manifest GROUP BY ALL),
r AS (SELECT batch, {_NAME} AS sample, count(*) AS reads FROM (SELECT DISTINCT * FROM fastq_reads) GROUP BY ALL),
a AS (SELECT batch, {_NAME} AS sample, true AS bam, count_if(flag & 2304 = 0 AND flag & 4 = 0) / nullif(count_if(flag & 2304 = 0), 0) AS mapped_rate
      FROM (SELECT DISTINCT * FROM aligned_reads) GROUP BY ALL),
g AS (SELECT batch, {_NAME} AS sample, true AS gvcf, count_if(alts <> '<NON_REF>') AS variants FROM (SELECT DISTINCT * FROM gvcf_records) GROUP BY ALL),
v AS (SELECT batch, {_NAME} AS sample, true AS vcf, count_if(gt NOT LIKE '%.%') / count(*) AS call_rate FROM (SELECT DISTINCT * FROM cohort_calls) GROUP BY ALL),
x AS (SELECT * FROM m FULL JOIN r USING (batch, sample) FULL JOIN a USING (batch, sample) FULL JOIN g USING (batch, sample) FULL JOIN v USING (batch, sample)),
o AS (SELECT *, [s FOR s IN ['raw', 'clean', 'bam', 'gvcf', 'vcf'] IF list_contains(coalesce(st, []), s)] AS sent,
  list_concat(CASE WHEN reads IS NULL THEN ['raw', 'clean'] ELSE [] END, CASE WHEN bam THEN [] ELSE ['bam'] END,
              CASE WHEN gvcf THEN [] ELSE ['gvcf'] END, CASE WHEN vcf THEN [] ELSE ['vcf'] END) AS gone FROM x WHERE sample <> '')
SELECT batch, sample, array_to_string(sent, ',') AS submitted, array_to_string([s FOR s IN sent IF list_contains(gone, s)], ',') AS absent,
  coalesce(reads, 0)::BIGINT AS reads, mapped_rate, coalesce(variants, 0)::BIGINT AS variants, call_rate FROM o"""
