"""BAM files cut into parts of every size give the same records; the files are made up for the test."""

import random
import struct
import zlib

from strandline.plans.alignments import bam_records
from strandline.sources import bam


def block(text):
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(text) + packer.flush()
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff\x06\0BC\x02\0" + struct.pack("<H", len(body) + 25) + body
            + struct.pack("<II", zlib.crc32(text), len(text)))


def sample_file(path, count, size, seed):
    """Records of 1 to 60 bases, cut into blocks of ``size`` bytes with an empty one among them."""
    rng = random.Random(seed)
    text, rows = b"BAM\1" + struct.pack("<ii", 4, 2) + b"@HD\n", []
    text = b"BAM\1" + struct.pack("<i", 4) + b"@HD\n" + struct.pack("<i", 2)
    for name in (b"chr1\0", b"chr2\0"):
        text += struct.pack("<i", len(name)) + name + struct.pack("<i", 5000)
    for i in range(count):
        n = rng.randint(0, 60)
        seq = "".join(rng.choice("ACGTN") for _ in range(n))
        codes = [bam.BASES.index(b) for b in seq] + [0]
        name = f"r{seed}.{i}".encode() + b"\0"
        tags = rng.choice([b"", b"NMC\x03RGZone\0", b"XBBs\x02\0\0\0\x01\0\x02\0NMi\x03\0\0\0RGZone\0"])
        placed = n > 0 and i % 5 > 0
        body = struct.pack("<iiBBHHHiiii", *((1, i) if placed else (-1, -1)), len(name), 60, 0, int(placed), 4 * (not placed), n, -1, -1, 0)
        body += name + (struct.pack("<I", n << 4) if placed else b"") + bytes(codes[k] << 4 | codes[k + 1] for k in range(0, n, 2))
        body += b"\x1e" * n + tags
        text += struct.pack("<i", len(body)) + body
        rows.append((name[:-1].decode(), 0 if placed else 4, "chr2" if placed else None, i + 1 if placed else None, 60,
                     f"{n}M" if placed else None, None, None, 0, seq or None, "?" * n or None,
                     3 if tags else None, "one" if tags else None))
    blocks = [block(text[i:i + size]) for i in range(0, len(text), size)]
    path.write_bytes(b"".join(blocks[:3]) + block(b"") + b"".join(blocks[3:]) + block(b""))
    return rows


def test_parts_of_any_size_give_each_record_once(tmp_path):
    for size in (700, 60_000):
        rows = sample_file(tmp_path / "one.bam", 1200, size, 1)
        length = (tmp_path / "one.bam").stat().st_size
        with open(tmp_path / "one.bam", "rb") as file:
            for part in (97, 1000, 9973, length):
                got = [r for start in range(0, length, part) for r in bam.records_between(file, length, start, min(start + part, length))]
                assert got == rows, (size, part)


def test_records_of_several_files_carry_their_sample(spark, tmp_path):
    rows = {s: sample_file(tmp_path / f"{s}.bam", n, 5000, n) for s, n in (("S1", 300), ("S2", 0), ("S3", 40))}
    manifest = spark.createDataFrame([("B1", s, str(tmp_path / f"{s}.bam")) for s in rows], "batch string, sample string, path string")
    got = bam_records(spark, manifest, part_bytes=2000)
    assert bam.read_bam(spark, str(tmp_path / "S1.bam"), part_bytes=2000).rdd.getNumPartitions() > 4
    fields = [f for f in bam.SCHEMA.fieldNames() if f != "path"]
    assert sorted(map(repr, ((r["sample"], *(r[f] for f in fields)) for r in got.collect()))) == sorted(
        repr((s, *row)) for s, found in rows.items() for row in found)
