"""BAM files as a Spark data source that reads one file in many parts.

A BAM file is a chain of compressed blocks, each at most 64 KB.  A part takes the blocks that
start in its range of bytes.  Records may run across blocks and parts, so a part looks for the
first record that starts in its own blocks, by checking that a chain of plausible records
follows, and reads on into the next part to finish its last one.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PART_BYTES = 64 << 20
MAGIC = b"\x1f\x8b\x08\x04"
#: Longest decompressed block.
BLOCK = 1 << 16
#: Records that must follow each other for a position to count as the start of one.
CHAIN = 8
BASES = "=ACMGRSVTWYHKDBN"
OPS = "MIDNSHP=X"

SCHEMA = T.StructType([
    T.StructField(n, k) for n, k in [
        ("path", T.StringType()), ("qname", T.StringType()), ("flag", T.IntegerType()), ("contig", T.StringType()),
        ("pos", T.LongType()), ("mapq", T.IntegerType()), ("cigar", T.StringType()), ("mate_contig", T.StringType()),
        ("mate_pos", T.LongType()), ("tlen", T.LongType()), ("seq", T.StringType()), ("qual", T.StringType()),
        ("nm", T.IntegerType()), ("rg_id", T.StringType())]])


class Blocks:
    """Decompressed bytes of a file from one block on, with the file position of each block."""

    def __init__(self, file, start: int, size: int):
        self.file, self.at, self.size = file, start, size
        self.data, self.base, self.starts = bytearray(), 0, []

    def more(self) -> bool:
        """Append the next block; False at the end of the file."""
        while self.at < self.size:
            self.file.seek(self.at)
            head = self.file.read(BLOCK)
            length = _block_length(head, 0)
            self.starts.append((self.base + len(self.data), self.at))
            self.at += length
            text = zlib.decompress(head[12 + struct.unpack_from("<H", head, 10)[0]:length - 8], -15)
            self.data += text
            if text:
                return True
        return False

    def need(self, end: int) -> bool:
        """Whether the stream reaches ``end``, reading on if it must."""
        while self.base + len(self.data) < end:
            if not self.more():
                return False
        return True

    def get(self, start: int, end: int) -> bytes:
        return bytes(self.data[start - self.base:end - self.base])

    def forget(self, start: int) -> None:
        """Drop what lies before ``start``."""
        if start - self.base > 16 * BLOCK:
            del self.data[:start - self.base]
            self.base = start
            self.starts = [s for i, s in enumerate(self.starts) if i + 1 == len(self.starts) or self.starts[i + 1][0] > start]

    def file_position(self, at: int) -> int:
        """Where the block that holds stream position ``at`` starts in the file."""
        return max((s for s in self.starts if s[0] <= at))[1]


def _block_length(head: bytes, at: int) -> int:
    """Compressed length of the block at ``at``, or 0 if there is none."""
    if head[at:at + 4] != MAGIC or len(head) < at + 18:
        return 0
    extra, field = struct.unpack_from("<H", head, at + 10)[0], at + 12
    while field < at + 12 + extra and field + 6 <= len(head):
        kind, size = head[field:field + 2], struct.unpack_from("<H", head, field + 2)[0]
        if kind == b"BC":
            return struct.unpack_from("<H", head, field + 4)[0] + 1
        field += 4 + size
    return 0


def first_block(file, start: int, size: int) -> int:
    """File position of the first block at or after ``start``; ``size`` if there is none."""
    file.seek(start)
    head = file.read(3 * BLOCK)
    for found in re.finditer(re.escape(MAGIC), head):
        length = _block_length(head, found.start())
        # Random bytes can look like a block; a real one is followed by another or by the end.
        after = found.start() + length
        if length and (start + after == size or head[after:after + 4] == MAGIC):
            return start + found.start()
    return size


def read_header(blocks: Blocks) -> tuple[list[tuple[str, int]], int]:
    """Contig names and lengths, and where the records start."""
    def number(at: int) -> int:
        if not blocks.need(at + 4):
            raise ValueError("the file ends within its header")
        return struct.unpack("<i", blocks.get(at, at + 4))[0]

    blocks.need(4)
    if blocks.get(0, 4) != b"BAM\1":
        raise ValueError("not a BAM file")
    at = 8 + number(4)
    count, at, contigs = number(at), at + 4, []
    for _ in range(count):
        size = number(at)
        length = number(at + 4 + size)
        contigs.append((blocks.get(at + 4, at + 3 + size).decode(), length))
        at += 8 + size
    return contigs, at


def _plausible(blocks: Blocks, at: int, contigs: list[tuple[str, int]]) -> int:
    """End of the record at ``at`` if there can be one, else 0."""
    if not blocks.need(at + 36):
        return 0
    size, ref, pos, name, _, _, ops, _, bases, mate, mate_pos, _ = struct.unpack("<iiiBBHHHiiii", blocks.get(at, at + 36))
    fixed = 32 + name + 4 * ops + (bases + 1) // 2 + bases
    ok = (size >= fixed and bases >= 0 and name > 0 and -1 <= ref < len(contigs) and -1 <= mate < len(contigs) and pos >= -1
          and mate_pos >= -1 and size < fixed + (1 << 24))
    if not ok or not blocks.need(at + 36 + name):
        return 0
    text = blocks.get(at + 36, at + 36 + name)
    return at + 4 + size if text[-1] == 0 and all(33 <= c <= 126 for c in text[:-1]) else 0


def first_record(blocks: Blocks, contigs: list[tuple[str, int]]) -> int | None:
    """Stream position of the first record that starts in ``blocks``, or None if there is none."""
    at = 0
    while blocks.need(at + 1):
        end = at
        for _ in range(CHAIN):
            end = _plausible(blocks, end, contigs)
            if not end or not blocks.need(end + 1):
                break
        if end and blocks.need(end):
            return at
        at += 1
    return None


def _tags(data: bytes, at: int) -> tuple[int | None, str | None]:
    """The NM and RG tags among a record's optional fields."""
    nm = group = None
    sizes = {"A": 1, "c": 1, "C": 1, "s": 2, "S": 2, "i": 4, "I": 4, "f": 4}
    while at + 3 <= len(data):
        tag, kind = data[at:at + 2], chr(data[at + 2])
        at += 3
        if kind in "ZH":
            end = data.index(0, at)
            group = data[at:end].decode() if tag == b"RG" else group
            at = end + 1
        elif kind == "B":
            at += 5 + sizes[chr(data[at])] * struct.unpack_from("<i", data, at + 1)[0]
        else:
            if tag == b"NM" and kind in "cCsSiI":
                nm = struct.unpack_from("<" + {"c": "b", "C": "B", "s": "h", "S": "H", "i": "i", "I": "I"}[kind], data, at)[0]
            at += sizes[kind]
    return nm, group


def parse_record(data: bytes, contigs: list[tuple[str, int]]) -> tuple:
    """Fields of one record, without its length, in the order of ``SCHEMA`` after ``path``; absent ones are null."""
    ref, pos, name, mapq, _, ops, flag, bases, mate, mate_pos, tlen = struct.unpack_from("<iiBBHHHiiii", data)
    at = 32 + name
    cigar = "".join(f"{c >> 4}{OPS[c & 15]}" for c in struct.unpack_from(f"<{ops}I", data, at)) or None
    at += 4 * ops
    packed = data[at:at + (bases + 1) // 2]
    seq = "".join(BASES[b >> 4] + BASES[b & 15] for b in packed)[:bases] or None
    at += len(packed)
    codes = data[at:at + bases]
    qual = None if not bases or codes[0] == 255 else bytes(q + 33 for q in codes).decode("latin-1")
    place = lambda i: contigs[i][0] if i >= 0 else None
    return (data[32:at and 31 + name].decode(), flag, place(ref), pos + 1 if pos >= 0 else None, mapq, cigar, place(mate),
            mate_pos + 1 if mate_pos >= 0 else None, tlen, seq, qual, *_tags(data, at + bases))


def records_between(file, size: int, start: int, end: int) -> Iterator[tuple]:
    """Records that start in blocks that start in [start, end) of the file."""
    header = Blocks(file, 0, size)
    contigs, first = read_header(header)
    after_header = header.file_position(first) if header.need(first + 1) else size
    if end <= after_header:
        return
    if start <= after_header:
        blocks, at = header, first
    else:
        begin = first_block(file, start, size)
        if begin >= end:
            return
        blocks = Blocks(file, begin, size)
        at = first_record(blocks, contigs)
    while at is not None and blocks.need(at + 4) and blocks.file_position(at) < end:
        stop = at + 4 + struct.unpack("<i", blocks.get(at, at + 4))[0]
        if not blocks.need(stop):
            raise ValueError("the file ends within a record")
        yield parse_record(blocks.get(at + 4, stop), contigs)
        at = stop
        blocks.forget(at)


class BamPart(InputPartition):
    def __init__(self, path: str, size: int, start: int, end: int):
        self.path, self.size, self.start, self.end = path, size, start, end


class BamReader(DataSourceReader):
    def __init__(self, options: dict):
        # Paths and sizes come from Spark's own listing, one "size path" a line.
        self.files = [line.split(" ", 1) for line in options["files"].splitlines()]
        self.part_bytes = int(options.get("partbytes", PART_BYTES))

    def partitions(self) -> list[BamPart]:
        return [BamPart(path, int(size), start, min(start + self.part_bytes, int(size)))
                for size, path in self.files for start in range(0, int(size), self.part_bytes)]

    def read(self, part: BamPart) -> Iterator[tuple]:
        from pyarrow import fs

        # Spark writes local paths as file:/x, for which others want file:///x.
        files, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", part.path))
        with files.open_input_file(path) as file:
            for row in records_between(file, part.size, part.start, part.end):
                yield (part.path, *row)


class BamSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "strandline_bam"

    def schema(self) -> T.StructType:
        return SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return BamReader(self.options)


def read_bam(spark: SparkSession, *paths: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Records of the BAM files at ``paths`` (files, folders or patterns) with the ``path`` of their file.

    Large files are read in parts of ``part_bytes`` at once; the rows don't depend on it.
    """
    listed = spark.read.format("binaryFile").load(list(paths)).select("path", "length").collect()
    files = "\n".join(f"{r.length} {r.path}" for r in sorted(listed) if r.length)
    if not files:
        return spark.createDataFrame([], SCHEMA)
    spark.dataSource.register(BamSource)
    return spark.read.format("strandline_bam").option("files", files).option("partBytes", part_bytes).load()
