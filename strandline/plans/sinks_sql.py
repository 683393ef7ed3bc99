"""Reference SQL (DuckDB dialect) for what the sink and streaming jobs report."""

from __future__ import annotations

from strandline.plans.cohort_sql import _BASE

_PAIRS = """recs AS (SELECT DISTINCT * FROM fastq_reads WHERE length(qual) = length(seq)),
pairs AS (SELECT a.batch, a.sample, a.seq AS s1, b.seq AS s2 FROM recs a JOIN recs b
          ON a.batch = b.batch AND a.sample = b.sample AND a.read_idx = b.read_idx AND a.mate = 1 AND b.mate = 2)"""

WRITE_CLEAN_FASTQ = f"""WITH {_PAIRS}
SELECT batch, sample, 1 AS mate, count(*)::BIGINT AS records, sum(length(s1))::BIGINT AS bases FROM pairs GROUP BY ALL
UNION ALL
SELECT batch, sample, 2 AS mate, count(*)::BIGINT AS records, sum(length(s2))::BIGINT AS bases FROM pairs GROUP BY ALL"""

WRITE_SORTED_ALIGNMENTS = """WITH r AS (SELECT DISTINCT * FROM aligned_reads),
k AS (SELECT r.*, ((flag & 4) = 0 AND r.contig IS NOT NULL) AS placed, c.contig_idx FROM r
      LEFT JOIN contig_index c ON r.contig = c.contig)
SELECT batch, sample, count(*)::BIGINT AS records, count_if(placed)::BIGINT AS placed,
       count_if(NOT placed)::BIGINT AS unplaced,
       arg_min(CASE WHEN placed THEN contig END, CASE WHEN placed THEN contig_idx END) AS first_contig,
       arg_max(CASE WHEN placed THEN contig END, CASE WHEN placed THEN contig_idx END) AS last_contig
FROM k GROUP BY ALL"""

STREAMING_READ_QC = """WITH r AS (SELECT DISTINCT * FROM fastq_reads WHERE length(qual) = length(seq))
SELECT batch, sample, mate, count(*)::BIGINT AS reads, sum(length(seq))::BIGINT AS bases,
       sum(len(list_filter(string_split(qual, ''), lambda c: ascii(c) - 33 >= 30)))::BIGINT AS q30_bases,
       sum(len(list_filter(string_split(seq, ''), lambda c: upper(c) = 'N')))::BIGINT AS n_bases
FROM r GROUP BY ALL"""

LATE_SUBMISSION_REPORT = """WITH m AS (SELECT batch, entry_id, submitted_at,
       max(submitted_at) OVER (PARTITION BY batch ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
       FROM sample_manifest),
f AS (SELECT batch, CAST(submitted_at AS DATE) AS day,
             (prev IS NOT NULL AND submitted_at < prev - INTERVAL 48 HOUR) AS late FROM m)
SELECT batch, day, count_if(NOT late)::BIGINT AS on_time, count_if(late)::BIGINT AS late FROM f GROUP BY ALL"""

INCREMENTAL_GVCF_STORE = """SELECT batch, sample, contig, pos, "end", ref, alts, gt, dp, min_dp, gq
FROM (SELECT DISTINCT * FROM gvcf_records)"""

WRITE_VARIANT_SETS = f"""WITH {_BASE},
smp AS (SELECT batch, count(DISTINCT sample) AS n FROM cohort_calls GROUP BY batch)
SELECT m.batch, m.vset AS "set", count(*)::BIGINT AS records, any_value(coalesce(smp.n, 0))::BIGINT AS samples
FROM members m LEFT JOIN smp USING (batch) GROUP BY m.batch, m.vset"""
