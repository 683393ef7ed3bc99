"""Reference SQL (DuckDB dialect) stating what the alignment jobs return.

Depth is derived here the direct way, one row per aligned base, as an
independent check of the event-and-segment plans the jobs use.
"""

from __future__ import annotations

_RECS = "recs AS (SELECT DISTINCT * FROM aligned_reads)"

# CIGAR operations with their reference and query offsets.
_STEPS = r"""
ops AS (SELECT *, regexp_extract_all(cigar, '(\d+)[MIDNSHP=X]', 1) AS ls,
               regexp_extract_all(cigar, '\d+([MIDNSHP=X])', 1) AS os FROM recs WHERE cigar IS NOT NULL),
st0 AS (SELECT *, unnest(range(1, len(ls) + 1)) AS k FROM ops),
st AS (SELECT *, ls[k]::BIGINT AS oplen, os[k] AS op,
              coalesce(list_sum(list_transform(range(1, k), lambda j: CASE WHEN os[j] IN ('M', 'D', 'N', '=', 'X') THEN ls[j]::BIGINT ELSE 0 END)), 0) AS r_off,
              coalesce(list_sum(list_transform(range(1, k), lambda j: CASE WHEN os[j] IN ('M', 'I', 'S', '=', 'X') THEN ls[j]::BIGINT ELSE 0 END)), 0) AS q_off
       FROM st0)
"""

_DEPTH = _RECS + "," + _STEPS + """,
cov0 AS (SELECT batch, sample, contig, pos + r_off AS b0, oplen FROM st
         WHERE op IN ('M', '=', 'X') AND (flag & 2308) = 0 AND contig IS NOT NULL AND pos IS NOT NULL),
cov AS (SELECT batch, sample, contig, b0 + unnest(range(0, oplen)) AS p FROM cov0),
depth AS (SELECT batch, sample, contig, p, count(*) AS d FROM cov GROUP BY ALL)
"""

TAG_READ_GROUP = f"""WITH {_RECS}
SELECT batch, sample, qname, flag, sample AS rg_id, sample AS rg_lb, sample AS rg_pl, sample AS rg_sm,
       sample AS rg_pu FROM recs"""

SORT_ALIGNMENTS = f"""WITH {_RECS},
k AS (SELECT r.*, ((flag & 4) = 0 AND r.contig IS NOT NULL AND pos IS NOT NULL) AS placed, c.contig_idx
      FROM recs r LEFT JOIN contig_index c ON r.contig = c.contig)
SELECT batch, sample, qname, flag, contig, pos,
       rank() OVER (PARTITION BY batch, sample ORDER BY NOT placed,
                    CASE WHEN placed THEN contig_idx END, CASE WHEN placed THEN pos END)::BIGINT AS rank
FROM k"""

ALIGNMENT_SUMMARY = f"""WITH {_RECS},
r AS (SELECT *, coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\\d+)[M=X]', 1), lambda x: x::BIGINT)), 0) AS aligned,
             ((flag & 2304) = 0) AS prim, ((flag & 2304) = 0 AND (flag & 4) = 0) AS mapped
      FROM recs)
SELECT batch, sample, count_if(prim)::BIGINT AS sequences, count_if(mapped)::BIGINT AS mapped,
       count_if(prim AND (flag & 4) <> 0)::BIGINT AS unmapped, count_if(prim AND (flag & 1) <> 0)::BIGINT AS paired,
       count_if(mapped AND (flag & 2) <> 0)::BIGINT AS proper, count_if(prim AND (flag & 1024) <> 0)::BIGINT AS duplicates,
       count_if(mapped AND mapq = 0)::BIGINT AS mapq0,
       count_if(mapped AND (flag & 1) <> 0 AND (flag & 8) = 0 AND mate_contig <> contig)::BIGINT AS cross_contig,
       count_if((flag & 256) <> 0)::BIGINT AS secondary, count_if((flag & 2048) <> 0)::BIGINT AS supplementary,
       sum(CASE WHEN mapped THEN coalesce(length(seq), 0) ELSE 0 END)::BIGINT AS bases_mapped,
       sum(CASE WHEN mapped THEN coalesce(nm, 0) ELSE 0 END)::BIGINT AS mismatches,
       CASE WHEN sum(CASE WHEN mapped THEN aligned ELSE 0 END) > 0 THEN
         sum(CASE WHEN mapped THEN coalesce(nm, 0) ELSE 0 END) / sum(CASE WHEN mapped THEN aligned ELSE 0 END) END AS error_rate,
       avg(CASE WHEN prim THEN length(seq) END) AS mean_length,
       sum(CASE WHEN prim AND qual IS NOT NULL THEN list_sum(list_transform(string_split(qual, ''), lambda c: ascii(c) - 33)) ELSE 0 END)
         / nullif(sum(CASE WHEN prim AND qual IS NOT NULL THEN length(qual) ELSE 0 END), 0) AS mean_qual
FROM r GROUP BY ALL"""

DEPTH_SEGMENTS = f"""WITH {_DEPTH},
g AS (SELECT *, p - row_number() OVER (PARTITION BY batch, sample, contig, d ORDER BY p) AS grp FROM depth)
SELECT batch, sample, contig, min(p) AS start, max(p) AS "end", d::INT AS depth FROM g GROUP BY batch, sample, contig, d, grp"""

COVERAGE_HISTOGRAM = f"""WITH {_DEPTH}
SELECT batch, sample, least(d, 31)::INT AS depth_bin, count(*)::BIGINT AS positions FROM depth GROUP BY ALL"""

INSERT_SIZE_STATS = f"""WITH {_RECS},
r AS (SELECT *, (flag & 16) <> 0 AS rv, (flag & 32) <> 0 AS mrv FROM recs
      WHERE (flag & 64) <> 0 AND (flag & (4 | 8 | 256 | 2048)) = 0 AND mate_contig = contig AND tlen <> 0),
o AS (SELECT *, CASE WHEN rv = mrv THEN 'other'
                     WHEN (CASE WHEN rv THEN mate_pos ELSE pos END) <= (CASE WHEN rv THEN pos ELSE mate_pos END) THEN 'inward'
                     ELSE 'outward' END AS orient FROM r)
SELECT batch, sample, abs(tlen) AS insert_size, count(*)::BIGINT AS pairs, count_if(orient = 'inward')::BIGINT AS inward,
       count_if(orient = 'outward')::BIGINT AS outward, count_if(orient = 'other')::BIGINT AS other
FROM o GROUP BY ALL"""

READ_HISTOGRAMS = f"""WITH {_RECS},
p AS (SELECT *, CASE WHEN (flag & 64) <> 0 THEN 1 WHEN (flag & 128) <> 0 THEN 2 ELSE 0 END AS m FROM recs WHERE (flag & 2304) = 0),
v AS (SELECT batch, sample, m, 'length' AS measure, length(seq) AS value FROM p WHERE seq IS NOT NULL
      UNION ALL SELECT batch, sample, m, 'mapq', mapq FROM p WHERE (flag & 4) = 0
      UNION ALL SELECT batch, sample, m, 'gc',
             floor(100.0 * len(list_filter(string_split(upper(seq), ''), lambda c: c IN ('G', 'C'))) / length(seq) + 0.5)
      FROM p WHERE length(seq) > 0),
mm AS (SELECT batch, sample, m AS mate, measure, value FROM v WHERE m > 0
       UNION ALL SELECT batch, sample, 0, measure, value FROM v)
SELECT batch, sample, measure, mate::INT AS mate, value::INT AS value, count(*)::BIGINT AS reads FROM mm GROUP BY ALL"""

ALIGNMENT_CYCLE_PROFILE = f"""WITH {_RECS},
p AS (SELECT batch, sample, CASE WHEN (flag & 64) <> 0 THEN 1 WHEN (flag & 128) <> 0 THEN 2 ELSE 0 END AS mate,
             CASE WHEN (flag & 16) <> 0 THEN reverse(translate(upper(seq), 'ACGT', 'TGCA')) ELSE upper(seq) END AS s,
             CASE WHEN (flag & 16) <> 0 THEN reverse(qual) ELSE qual END AS q
      FROM recs WHERE (flag & 2304) = 0 AND seq IS NOT NULL AND qual IS NOT NULL AND length(seq) = length(qual) AND length(seq) > 0),
b AS (SELECT batch, sample, mate, unnest(range(1, length(s) + 1)) AS cycle, s, q FROM p),
c AS (SELECT batch, sample, mate, cycle, substr(s, cycle, 1) AS base, ascii(substr(q, cycle, 1)) - 33 AS phred FROM b)
SELECT batch, sample, mate::INT AS mate, cycle::INT AS cycle, count(*)::BIGINT AS reads, avg(phred) AS mean_qual,
       count_if(base = 'A')::BIGINT AS a, count_if(base = 'C')::BIGINT AS c, count_if(base = 'G')::BIGINT AS g,
       count_if(base = 'T')::BIGINT AS t, count_if(base = 'N')::BIGINT AS n
FROM c GROUP BY ALL"""

ALIGNMENT_INDELS = f"""WITH {_RECS}, {_STEPS.strip()},
q AS (SELECT *, list_sum(list_transform(range(1, len(ls) + 1), lambda j: CASE WHEN os[j] IN ('M', 'I', 'S', '=', 'X') THEN ls[j]::BIGINT ELSE 0 END)) AS qlen
      FROM st WHERE op IN ('I', 'D') AND (flag & (4 | 256 | 2048)) = 0)
SELECT batch, sample, CASE WHEN op = 'I' THEN 'ins' ELSE 'del' END AS kind, oplen::INT AS length,
       (CASE WHEN (flag & 16) <> 0 THEN qlen - q_off - CASE WHEN op = 'I' THEN oplen ELSE 0 END + 1 ELSE q_off + 1 END)::INT AS cycle,
       count(*)::BIGINT AS events
FROM q GROUP BY ALL"""

CALLABLE_READS = f"""WITH {_RECS}
SELECT batch, sample, qname, flag, contig, pos, mapq, cigar FROM recs
WHERE (flag & (4 | 256 | 512 | 1024)) = 0 AND contig IS NOT NULL AND pos IS NOT NULL AND cigar IS NOT NULL
  AND mapq >= 20 AND mapq < 255"""

_REFLEN = r"""list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: x::BIGINT))"""
_QLEN = r"""coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MIS=X]', 1), lambda x: x::BIGINT)), 0)"""

ALIGNMENTS_IN_REGION = f"""WITH {_RECS}
SELECT batch, sample, qname, flag, pos, pos + {_REFLEN} - 1 AS "end", cigar FROM recs
WHERE (flag & 4) = 0 AND contig = 'chr2' AND pos IS NOT NULL AND cigar IS NOT NULL
  AND pos <= 150000 AND pos + {_REFLEN} - 1 >= 100001"""

INGEST_ALIGNMENTS = f"""WITH {_RECS},
v AS (SELECT r.*, c.contig AS known FROM recs r LEFT JOIN contig_index c ON r.contig = c.contig)
SELECT batch, sample, qname, flag, contig, pos,
       CASE WHEN (flag & 4) = 0 THEN pos + {_REFLEN} - 1 END AS "end", mapq, cigar, (flag & 2304) = 0 AS is_primary
FROM v
WHERE NOT ((flag & 4) = 0 AND (known IS NULL OR pos IS NULL OR pos < 1 OR cigar IS NULL))
  AND NOT (seq IS NOT NULL AND qual IS NOT NULL AND length(seq) <> length(qual))
  AND NOT (seq IS NOT NULL AND cigar IS NOT NULL AND {_QLEN} <> length(seq))"""

_GENOME_BASES = """gb0 AS (SELECT DISTINCT contig, start, seq FROM genome_tiles),
gb AS (SELECT contig, start + i - 1 AS p, substr(seq, i, 1) AS base FROM (SELECT *, unnest(range(1, length(seq) + 1)) AS i FROM gb0))"""

GC_DEPTH = f"""WITH {_DEPTH}, {_GENOME_BASES},
bins AS (SELECT contig, (p - 1) // 20000 AS b, count_if(upper(base) IN ('G', 'C')) AS gc, count_if(upper(base) <> 'N') AS acgt
         FROM gb GROUP BY ALL HAVING count_if(upper(base) <> 'N') > 0),
kept AS (SELECT b.*, floor(100.0 * gc / acgt + 0.5)::INT AS gc_percent,
                least((b.b + 1) * 20000, c.length) - b.b * 20000 AS blen
         FROM bins b JOIN contig_index c USING (contig)),
samples AS (SELECT DISTINCT batch, sample FROM recs),
dsum AS (SELECT batch, sample, contig, (p - 1) // 20000 AS b, sum(d) AS s FROM depth GROUP BY ALL),
fullb AS (SELECT s.batch, s.sample, k.gc_percent, coalesce(d.s, 0) / k.blen AS md
         FROM samples s CROSS JOIN kept k LEFT JOIN dsum d ON d.batch = s.batch AND d.sample = s.sample
         AND d.contig = k.contig AND d.b = k.b)
SELECT batch, sample, gc_percent, count(*)::BIGINT AS bins, quantile_cont(md, 0.1) AS p10, quantile_cont(md, 0.25) AS p25,
       quantile_cont(md, 0.5) AS p50, quantile_cont(md, 0.75) AS p75, quantile_cont(md, 0.9) AS p90
FROM fullb GROUP BY ALL"""

PILEUP = f"""WITH {_RECS}, {_STEPS.strip()}, {_GENOME_BASES},
c AS (SELECT * FROM st WHERE (flag & (4 | 256 | 512 | 1024)) = 0 AND contig IS NOT NULL AND pos IS NOT NULL
      AND seq IS NOT NULL AND mapq >= 20 AND mapq < 255),
m AS (SELECT batch, sample, contig, pos + r_off + i AS p, upper(substr(seq, (q_off + i + 1)::INT, 1)) AS kind,
             ascii(substr(qual, (q_off + i + 1)::INT, 1)) - 33 AS q
      FROM (SELECT *, unnest(range(0, oplen)) AS i FROM c WHERE op IN ('M', '=', 'X'))),
d AS (SELECT batch, sample, contig, pos + r_off + i AS p, 'D' AS kind FROM (SELECT *, unnest(range(0, oplen)) AS i FROM c WHERE op = 'D')),
ins AS (SELECT batch, sample, contig, pos + r_off - 1 AS p, 'I' AS kind FROM c WHERE op = 'I'),
ev AS (SELECT batch, sample, contig, p, kind FROM m WHERE q >= 10 AND kind IN ('A', 'C', 'G', 'T', 'N')
       UNION ALL SELECT * FROM d UNION ALL SELECT * FROM ins),
agg AS (SELECT batch, sample, contig, p AS pos, count_if(kind = 'A')::INT AS a, count_if(kind = 'C')::INT AS c,
               count_if(kind = 'G')::INT AS g, count_if(kind = 'T')::INT AS t, count_if(kind = 'N')::INT AS n,
               count_if(kind = 'D')::INT AS del, count_if(kind = 'I')::INT AS ins FROM ev GROUP BY ALL)
SELECT a.batch, a.sample, a.contig, a.pos, upper(g.base) AS ref_base, a.a, a.c, a.g, a.t, a.n, a.del, a.ins,
       (a.a + a.c + a.g + a.t + a.n + a.del)::INT AS depth
FROM agg a LEFT JOIN gb g ON a.contig = g.contig AND a.pos = g.p"""

ACTIVE_REGIONS = PILEUP.replace("SELECT a.batch, a.sample, a.contig, a.pos, upper(g.base) AS ref_base", """, pl AS (SELECT a.batch, a.sample, a.contig, a.pos, upper(g.base) AS ref_base""", 1) + """),
act AS (SELECT batch, sample, contig, pos FROM pl WHERE
        (a + c + g + t - CASE ref_base WHEN 'A' THEN a WHEN 'C' THEN c WHEN 'G' THEN g WHEN 'T' THEN t ELSE 0 END) >= 2
        OR del >= 2 OR ins >= 2),
gi AS (SELECT *, CASE WHEN pos - lag(pos) OVER w > 201 OR lag(pos) OVER w IS NULL THEN 1 ELSE 0 END AS nw
       FROM act WINDOW w AS (PARTITION BY batch, sample, contig ORDER BY pos)),
gj AS (SELECT *, sum(nw) OVER (PARTITION BY batch, sample, contig ORDER BY pos) AS isl FROM gi),
reg AS (SELECT j.batch, j.sample, j.contig, greatest(1, min(pos) - 100) AS rs, least(any_value(ci.length), max(pos) + 100) AS re
        FROM gj j JOIN contig_index ci USING (contig) GROUP BY j.batch, j.sample, j.contig, isl),
pieces AS (SELECT batch, sample, contig, rs, re, unnest(range(0, ((re - rs) // 300 + 1)::BIGINT)) AS k FROM reg),
pc AS (SELECT batch, sample, contig, rs + k * 300 AS start, least(re, rs + k * 300 + 299) AS "end" FROM pieces)
SELECT p.batch, p.sample, p.contig, p.start, p."end",
       (SELECT count(*) FROM act x WHERE x.batch = p.batch AND x.sample = p.sample AND x.contig = p.contig
        AND x.pos BETWEEN p.start AND p."end")::INT AS active_positions
FROM pc p"""

LOAD_GENOME = f"""WITH {_GENOME_BASES},
t AS (SELECT contig, ((p - 1) // 10000) * 10000 + 1 AS start, max(p) AS "end", string_agg(base, '' ORDER BY p) AS raw
      FROM gb GROUP BY ALL)
SELECT contig, start, "end", upper(raw) AS seq, length(regexp_replace(raw, '[^a-z]', '', 'g'))::INT AS masked,
       length(regexp_replace(raw, '[^Nn]', '', 'g'))::INT AS n_bases
FROM t"""

MARK_DUPLICATES = f"""WITH {_RECS},
c0 AS (SELECT *, coalesce(rg_lb, sample) AS library,
              coalesce(list_sum(list_transform(string_split(qual, ''), lambda x: CASE WHEN ascii(x) - 33 >= 15 THEN ascii(x) - 33 ELSE 0 END)), 0) AS score,
              CASE WHEN (flag & 16) <> 0
                   THEN pos + {_REFLEN} - 1 + coalesce(list_sum(list_transform(regexp_extract_all(regexp_extract(cigar, '((?:\\d+[SH])*)$', 1), '(\\d+)', 1), lambda x: x::BIGINT)), 0)
                   ELSE pos - coalesce(list_sum(list_transform(regexp_extract_all(regexp_extract(cigar, '^((?:\\d+[SH])*)', 1), '(\\d+)', 1), lambda x: x::BIGINT)), 0) END AS p5,
              CASE WHEN (flag & 16) <> 0 THEN '-' ELSE '+' END AS strand
       FROM recs WHERE (flag & 2308) = 0 AND contig IS NOT NULL AND pos IS NOT NULL AND cigar IS NOT NULL),
c AS (SELECT *, count(*) OVER (PARTITION BY batch, sample, qname) AS n FROM c0),
pr AS (SELECT batch, sample, qname, min(library) AS library, sum(score) AS sc,
              min((contig, p5, strand)) AS e1, max((contig, p5, strand)) AS e2 FROM c WHERE n = 2 GROUP BY ALL),
prr AS (SELECT *, row_number() OVER (PARTITION BY batch, sample, library, e1, e2 ORDER BY sc DESC, qname) AS rn FROM pr),
ends AS (SELECT DISTINCT batch, sample, library, e1 AS e FROM pr UNION SELECT DISTINCT batch, sample, library, e2 FROM pr),
lone AS (SELECT *, (contig, p5, strand) AS e FROM c WHERE n = 1),
lr AS (SELECT l.*, EXISTS (SELECT 1 FROM ends x WHERE x.batch = l.batch AND x.sample = l.sample AND x.library = l.library AND x.e = l.e) AS hit,
              row_number() OVER (PARTITION BY batch, sample, library, e ORDER BY score DESC, qname) AS rn FROM lone l),
dup_names AS (SELECT batch, sample, qname, rn > 1 AS dup FROM prr),
dup_lone AS (SELECT batch, sample, qname, flag, hit OR rn > 1 AS dup FROM lr)
SELECT r.batch, r.sample, r.qname, r.flag,
       coalesce(CASE WHEN c.n = 2 THEN dn.dup WHEN c.n = 1 THEN dl.dup END, false) AS duplicate
FROM recs r
LEFT JOIN c ON r.batch = c.batch AND r.sample = c.sample AND r.qname = c.qname AND r.flag = c.flag
  AND r.pos IS NOT DISTINCT FROM c.pos AND r.cigar IS NOT DISTINCT FROM c.cigar AND r.seq IS NOT DISTINCT FROM c.seq
  AND r.qual IS NOT DISTINCT FROM c.qual AND r.mapq IS NOT DISTINCT FROM c.mapq AND r.tlen = c.tlen
  AND r.contig IS NOT DISTINCT FROM c.contig AND r.mate_pos IS NOT DISTINCT FROM c.mate_pos
  AND r.nm IS NOT DISTINCT FROM c.nm AND r.rg_lb IS NOT DISTINCT FROM c.rg_lb AND r.rg_id IS NOT DISTINCT FROM c.rg_id
  AND r.mate_contig IS NOT DISTINCT FROM c.mate_contig AND r.rg_pl IS NOT DISTINCT FROM c.rg_pl
  AND r.rg_sm IS NOT DISTINCT FROM c.rg_sm AND r.rg_pu IS NOT DISTINCT FROM c.rg_pu
LEFT JOIN dup_names dn ON c.n = 2 AND dn.batch = r.batch AND dn.sample = r.sample AND dn.qname = r.qname
LEFT JOIN dup_lone dl ON c.n = 1 AND dl.batch = r.batch AND dl.sample = r.sample AND dl.qname = r.qname AND dl.flag = r.flag"""

SEED_CANDIDATES = """WITH g0 AS (SELECT DISTINCT contig, start, seq FROM genome_tiles),
gb AS (SELECT contig, start + i - 1 AS p, upper(substr(seq, i, 1)) AS base FROM (SELECT *, unnest(range(1, length(seq) + 1)) AS i FROM g0)),
gs AS (SELECT contig, string_agg(base, '' ORDER BY p) AS s FROM gb GROUP BY contig),
gw AS (SELECT contig, p, substr(s, p, 19) AS kmer FROM (SELECT *, unnest(range(1, length(s) - 17)) AS p FROM gs)),
gk AS (SELECT * FROM gw WHERE NOT contains(kmer, 'N')),
ok AS (SELECT kmer FROM gk GROUP BY kmer HAVING count(*) <= 500),
r AS (SELECT DISTINCT * FROM fastq_reads WHERE length(qual) = length(seq)),
rs AS (SELECT batch, sample, mate, read_idx, '+' AS strand, upper(seq) AS s FROM r
       UNION ALL SELECT batch, sample, mate, read_idx, '-', reverse(translate(upper(seq), 'ACGT', 'TGCA')) FROM r),
rw AS (SELECT batch, sample, mate, read_idx, strand, o, substr(s, o + 1, 19) AS kmer
       FROM (SELECT *, unnest(range(0, length(s) - 18)) AS o FROM rs WHERE length(s) >= 19))
SELECT w.batch, w.sample, w.mate, w.read_idx, g.contig, w.strand, g.p - w.o AS diagonal, count(*)::INT AS votes
FROM rw w JOIN gk g USING (kmer) WHERE w.kmer IN (SELECT kmer FROM ok) AND NOT contains(w.kmer, 'N')
GROUP BY ALL"""
