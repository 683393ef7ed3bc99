"""Reference SQL (DuckDB dialect) stating what the read QC jobs return."""

from __future__ import annotations

_CLEAN = """recs AS (SELECT DISTINCT * FROM fastq_reads WHERE length(qual) = length(seq))"""

_CORE = "regexp_replace(regexp_extract(name, '^(\\S*)', 1), '/[12]$', '')"

PAIR_MATES = f"""WITH {_CLEAN},
g AS (SELECT batch, sample, read_idx, count_if(mate = 1) AS n1, count_if(mate = 2) AS n2,
             min(CASE WHEN mate = 1 THEN {_CORE} END) AS c1, min(CASE WHEN mate = 2 THEN {_CORE} END) AS c2
      FROM recs GROUP BY ALL)
SELECT batch, sample, read_idx,
       CASE WHEN n1 > 1 OR n2 > 1 THEN 'conflict' WHEN n1 = 1 AND n2 = 1 THEN 'paired'
            WHEN n1 = 1 THEN 'orphan_mate1' ELSE 'orphan_mate2' END AS status,
       CASE WHEN n1 = 1 AND n2 = 1 THEN c1 = c2 END AS names_agree
FROM g WHERE n1 + n2 > 0"""

TRIM_POLYG = f"""WITH {_CLEAN},
r AS (SELECT *, reverse(upper(seq)) AS rev,
             (starts_with(name, 'A') OR starts_with(name, 'NB') OR starts_with(name, 'NS')) AS two FROM recs),
c AS (SELECT *, CASE WHEN two THEN coalesce(list_max(list_filter(range(10, length(seq) + 1),
          lambda t: substr(rev, t, 1) = 'G' AND length(replace(substr(rev, 1, t), 'G', '')) <= least(5, t // 8))), 0)
          ELSE 0 END AS cut FROM r)
SELECT batch, sample, mate, read_idx, cut::INT AS cut, (length(seq) - cut)::INT AS trimmed_length FROM c"""

_VERDICT = """CASE WHEN low * 100 > length(seq) * 40 THEN 'low_quality' WHEN nn > 5 THEN 'too_many_n'
                  WHEN length(seq) < 15 THEN 'too_short' ELSE 'pass' END"""

_COUNTS = f"""{_CLEAN},
cnt AS (SELECT *, len(list_filter(string_split(qual, ''), lambda c: ascii(c) - 33 < 15)) AS low,
               len(list_filter(string_split(seq, ''), lambda c: upper(c) = 'N')) AS nn FROM recs),
v AS (SELECT *, {_VERDICT} AS verdict FROM cnt)"""

CLASSIFY_READS = f"""WITH {_COUNTS}
SELECT batch, sample, mate, read_idx, length(seq)::INT AS length, low::INT AS low_q_bases,
       nn::INT AS n_bases, verdict FROM v"""

FILTER_PAIRS = f"""WITH {_COUNTS},
p AS (SELECT a.batch, a.sample, a.verdict AS v1, b.verdict AS v2
      FROM v a JOIN v b ON a.batch = b.batch AND a.sample = b.sample AND a.read_idx = b.read_idx
      AND a.mate = 1 AND b.mate = 2),
r AS (SELECT *, CASE WHEN v1 = 'low_quality' OR v2 = 'low_quality' THEN 'low_quality'
                     WHEN v1 = 'too_short' OR v2 = 'too_short' THEN 'too_short'
                     WHEN v1 = 'too_many_n' OR v2 = 'too_many_n' THEN 'too_many_n' ELSE 'pass' END AS verdict FROM p)
SELECT batch, sample, verdict, count(*)::BIGINT AS pairs, (2 * count(*))::BIGINT AS reads FROM r GROUP BY ALL"""

READ_STATS = f"""WITH {_CLEAN},
b AS (SELECT batch, sample, mate, length(seq) AS n,
             len(list_filter(string_split(qual, ''), lambda c: ascii(c) - 33 >= 20)) AS q20,
             len(list_filter(string_split(qual, ''), lambda c: ascii(c) - 33 >= 30)) AS q30,
             len(list_filter(string_split(seq, ''), lambda c: upper(c) IN ('G', 'C'))) AS gc FROM recs)
SELECT batch, sample, mate, count(*)::BIGINT AS reads, sum(n)::BIGINT AS bases,
       sum(q20)::BIGINT AS q20_bases, sum(q30)::BIGINT AS q30_bases,
       sum(q20) / sum(n) AS q20_rate, sum(q30) / sum(n) AS q30_rate, sum(gc) / sum(n) AS gc_rate,
       sum(n) / count(*) AS mean_length
FROM b GROUP BY ALL"""

CYCLE_PROFILE = f"""WITH {_CLEAN},
b AS (SELECT batch, sample, mate, unnest(range(1, length(seq) + 1)) AS cycle, seq, qual FROM recs),
c AS (SELECT batch, sample, mate, cycle, upper(substr(seq, cycle, 1)) AS base,
             ascii(substr(qual, cycle, 1)) - 33 AS q FROM b)
SELECT batch, sample, mate, cycle::INT AS cycle, count(*)::BIGINT AS reads, avg(q) AS mean_qual,
       count_if(base = 'A') / count(*) AS a_rate, count_if(base = 'C') / count(*) AS c_rate,
       count_if(base = 'G') / count(*) AS g_rate, count_if(base = 'T') / count(*) AS t_rate,
       count_if(base = 'N') / count(*) AS n_rate,
       count_if(base IN ('G', 'C')) / count(*) AS gc_rate
FROM c GROUP BY ALL"""

KMER_COUNTS = f"""WITH {_CLEAN},
k AS (SELECT batch, sample, substr(upper(seq), unnest(range(1, length(seq) - 3)), 5) AS kmer
      FROM recs WHERE length(seq) >= 5)
SELECT batch, sample, kmer, count(*)::BIGINT AS count FROM k WHERE NOT contains(kmer, 'N') GROUP BY ALL"""

DUPLICATION_RATE = f"""WITH {_CLEAN},
p AS (SELECT a.batch, a.sample, a.seq AS s1, b.seq AS s2 FROM recs a JOIN recs b
      ON a.batch = b.batch AND a.sample = b.sample AND a.read_idx = b.read_idx AND a.mate = 1 AND b.mate = 2)
SELECT batch, sample, count(*)::BIGINT AS pairs, count(DISTINCT (s1, s2))::BIGINT AS distinct_pairs,
       1 - count(DISTINCT (s1, s2)) / count(*) AS dup_rate
FROM p GROUP BY ALL"""

INGEST_FASTQ = f"""WITH d AS (SELECT DISTINCT * FROM fastq_reads),
k AS (SELECT *, count(*) OVER (PARTITION BY batch, sample, mate, read_idx) AS dup FROM d)
SELECT batch, sample, mate, read_idx, {_CORE} AS name, seq, qual FROM k
WHERE dup = 1 AND length(qual) = length(seq) AND regexp_full_match(seq, '[ACGTN]*')
  AND regexp_full_match(qual, '[!-~]*')"""
