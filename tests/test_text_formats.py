"""Text-format readers: round trips through files the tests write from the tables."""

import gzip
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strandline.operators.genome import retile
from strandline.sources import tables as T
from strandline.sources import text_formats as X


def fresh():
    return tempfile.mkdtemp(prefix="strandline-text-")


def _genome(odd):
    t = pq.read_table(os.path.join(odd, "genome_tiles.parquet")).to_pylist()
    seqs = {}
    for r in sorted({(r["contig"], r["start"], r["seq"]) for r in t}):
        seqs.setdefault(r[0], []).append(r[2])
    return {k: "".join(v) for k, v in seqs.items()}


def test_fasta_read_by_index_offsets_round_trips(spark, odd):
    folder = fresh()
    fasta, fai = os.path.join(folder, "g.fa"), os.path.join(folder, "g.fa.fai")
    genome = _genome(odd)
    with open(fasta, "w") as fh, open(fai, "w") as ih:
        offset = 0
        for name, seq in genome.items():
            header = f">{name} made-up description\n"
            fh.write(header)
            offset += len(header)
            ih.write(f"{name}\t{len(seq)}\t{offset}\t60\t61\n")
            for i in range(0, len(seq), 60):
                line = seq[i:i + 60] + "\n"
                fh.write(line)
                offset += len(line)
    got = X.read_genome(spark, fasta, fai, tile=1000)
    want = retile(T.genome_tiles(spark, odd), 1000).select("contig", "start", "seq")
    assert got.select("contig", "start", F.upper("seq").alias("seq")).exceptAll(want).count() == 0
    assert want.exceptAll(got.select("contig", "start", F.upper("seq").alias("seq"))).count() == 0
    contigs, listed = X.read_contigs(spark, fai, None)
    assert contigs.count() == len(genome)


def test_manifest_and_fastq_files(spark):
    folder = fresh()
    # Made-up records for the test.
    recs = {1: [("r1/1", "ACGTN", "IIII#"), ("r2/1", "GGGG", "IIII")],
            2: [("r1/2", "TTGCA", "IIIII"), ("r2/2", "CCCC", "IIII")]}
    paths = {}
    for mate, rows in recs.items():
        path = os.path.join(folder, f"S1_R{mate}.fq.gz")
        with gzip.open(path, "wt") as fh:
            for name, seq, qual in rows:
                fh.write(f"@{name}\n{seq}\n+\n{qual}\n")
        paths[mate] = path
    mpath = os.path.join(folder, "manifest.json")
    with open(mpath, "w") as fh:
        json.dump({"S1": [paths[1], paths[2]]}, fh)
    man = X.read_manifest(spark, mpath)
    assert [(r.sample, r.sample_idx) for r in man.collect()] == [("S1", 0)]
    got = {(r.mate, r.read_idx): (r.name, r.seq, r.qual) for r in X.read_fastq_files(spark, man, "B1").collect()}
    assert got == {(m, i): rows[i] for m, rows in recs.items() for i in range(len(rows))}


def test_sam_text_round_trip(spark, odd):
    folder = fresh()
    rows = [r for r in pq.read_table(os.path.join(odd, "aligned_reads.parquet")).to_pylist()
            if r["sample"] == "SMP000-017"]
    path = os.path.join(folder, "x.sam")
    with open(path, "w") as fh:
        fh.write("@HD\tVN:1.6\tSO:coordinate\n")
        fh.write("@RG\tID:SMP000-017\tLB:SMP000-017\tPL:SMP000-017\tSM:SMP000-017\tPU:SMP000-017\n")
        for r in rows:
            cols = [r["qname"], r["flag"], r["contig"] or "*", r["pos"] or 0, r["mapq"], r["cigar"] or "*",
                    ("=" if r["mate_contig"] == r["contig"] and r["contig"] else (r["mate_contig"] or "*")),
                    r["mate_pos"] or 0, r["tlen"], r["seq"] or "*", r["qual"] or "*"]
            tags = []
            if r["nm"] is not None:
                tags.append(f"NM:i:{r['nm']}")
            tags.append("RG:Z:SMP000-017")
            fh.write("\t".join(str(c) for c in cols + tags) + "\n")
    got = X.read_sam(spark, path, "SMP000-017", "B000")
    cols = ["qname", "flag", "contig", "pos", "mapq", "cigar", "mate_contig", "mate_pos", "tlen", "seq", "qual", "nm"]
    want = T.aligned_reads(spark, odd).where("sample = 'SMP000-017'").select(*cols)
    assert got.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*cols)).count() == 0
    assert got.where("rg_lb <> 'SMP000-017'").count() == 0
