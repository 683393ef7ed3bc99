"""Readers for the text formats a run receives: JSON manifests, FASTQ, FASTA + index,
contig lists, SAM, VCF and gVCF.

Line-oriented formats are read with Spark's text source.  FASTA is read by a
Python data source whose partitions are cut from the index's byte offsets, so
a genome is read in parallel slices and never passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strandline.functions import alleles as A
from strandline.operators.common import bounded_broadcast


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A JSON map {sample: [file1, file2]} as rows (sample, sample_idx, path1, path2).

    The manifest file is one small document, so it is read whole and numbered
    in-row by sample name.
    """
    text = spark.read.text(path, wholetext=True)
    entries = F.array_sort(F.map_entries(F.from_json("value", "map<string,array<string>>")))
    m = text.select(F.posexplode(entries).alias("sample_idx", "e"))
    return m.select(F.col("e.key").alias("sample"), F.col("sample_idx").cast("int"),
                    F.get("e.value", 0).alias("path1"), F.get("e.value", 1).alias("path2"))


def _plain_path(path):
    """A path without ``file:`` and repeated slashes, as Spark and users write it differently."""
    return F.regexp_replace(F.regexp_replace(path, r"^file:/+", "/"), r"(?<!:)/{2,}", "/")


def read_fastq_files(spark: SparkSession, manifest: DataFrame, batch: str) -> DataFrame:
    """FASTQ records of every manifest row (path1 = mate 1, path2 = mate 2), plain or gzip,
    with the record ordinal of each file as read_idx.

    Spark may read a file in several blocks and in any order, so lines are numbered inside
    each block and blocks are put in order by where they start in the file.
    """
    rows = manifest.select("sample", "path1", "path2").collect()
    paths = [p for r in rows for p in (r.path1, r.path2) if p]
    files = spark.createDataFrame(
        [(r.sample, m, p) for r in rows for m, p in ((1, r.path1), (2, r.path2)) if p],
        "sample string, mate int, path string")
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block")) \
        .withColumn("_id", F.monotonically_increasing_id())
    blocks = lines.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("file").orderBy("_block")) - F.col("_n")
    blocks = blocks.select("file", "_block", (before - F.col("_first")).alias("_shift"))
    n = lines.join(blocks, ["file", "_block"]).withColumn("_line", F.col("_id") + F.col("_shift"))
    recs = n.groupBy("file", (F.col("_line") / 4).cast("long").alias("read_idx")).agg(
        *[F.max(F.when(F.col("_line") % 4 == i, F.col("value"))).alias(c)
          for i, c in ((0, "header"), (1, "seq"), (3, "qual"))])
    files = files.withColumn("_name", _plain_path(F.col("path")))
    recs = recs.withColumn("_name", _plain_path(F.try_url_decode(F.regexp_replace("file", r"\+", "%2B"))))
    return recs.join(files, "_name").select(
        "sample", F.lit(batch).alias("batch"), "mate", "read_idx",
        F.substring("header", 2, 1 << 30).alias("name"), "seq", "qual")


FAI_SCHEMA = "contig string, length long, byte_offset long, line_bases int, line_bytes int"


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a small text file with their 1-based number (the file is read whole)."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("i", "line")) \
        .select((F.col("i") + 1).cast("int").alias("line_no"), "line")


def read_contigs(spark: SparkSession, fai: str, wanted: str | None = None):
    """(contigs, contig_list): the index as (contig, contig_idx, length, ...) in file order, and
    the wanted-contig list file as (line_no, contig), blank lines kept, when given."""
    rows = _numbered_lines(spark, fai).where(F.length("line") > 0)
    f = F.split("line", "\t")
    contigs = rows.select(F.get(f, 0).alias("contig"), (F.col("line_no") - 1).alias("contig_idx"),
                          F.get(f, 1).cast("long").alias("length"), F.get(f, 2).cast("long").alias("byte_offset"),
                          F.get(f, 3).cast("int").alias("line_bases"), F.get(f, 4).cast("int").alias("line_bytes"))
    listed = None
    if wanted:
        listed = _numbered_lines(spark, wanted).select("line_no", F.col("line").alias("contig"))
    return contigs, listed


class _FastaSlice(InputPartition):
    def __init__(self, path, contig, first_base, n_bases, byte_offset, line_bases, line_bytes):
        self.path, self.contig = path, contig
        self.first_base, self.n_bases = first_base, n_bases
        self.byte_offset, self.line_bases, self.line_bytes = byte_offset, line_bases, line_bytes


class FastaReader(DataSourceReader):
    def __init__(self, options, schema):
        self.path = options["path"]
        self.tile = int(options.get("tile", "10000"))
        self.index = options["index"]

    def partitions(self):
        parts = []
        with open(self.index) as fh:
            for line in fh:
                name, length, offset, lb, lbytes = line.rstrip("\n").split("\t")[:5]
                length, offset, lb, lbytes = int(length), int(offset), int(lb), int(lbytes)
                for start in range(0, length, self.tile):
                    parts.append(_FastaSlice(self.path, name, start, min(self.tile, length - start),
                                             offset, lb, lbytes))
        return parts

    def read(self, partition):
        p = partition
        line, col = divmod(p.first_base, p.line_bases)
        begin = p.byte_offset + line * p.line_bytes + col
        last_line, last_col = divmod(p.first_base + p.n_bases - 1, p.line_bases)
        end = p.byte_offset + last_line * p.line_bytes + last_col + 1
        with open(p.path, "rb") as fh:
            fh.seek(begin)
            raw = fh.read(end - begin)
        seq = raw.replace(b"\n", b"").replace(b"\r", b"").decode("ascii")
        yield (p.contig, p.first_base + 1, seq)


class FastaSource(DataSource):
    """``spark.read.format("fasta").option("index", fai).option("tile", n).load(path)``:
    one row per tile (contig, start, seq), tiles read in parallel from index offsets."""

    @classmethod
    def name(cls):
        return "fasta"

    def schema(self):
        return "contig string, start long, seq string"

    def reader(self, schema):
        return FastaReader(self.options, schema)


def read_genome(spark: SparkSession, fasta: str, fai: str, tile: int = 10_000) -> DataFrame:
    """The genome FASTA as fixed tiles (contig, start, seq), cut from the index's byte offsets."""
    spark.dataSource.register(FastaSource)
    return (spark.read.format("fasta").option("index", fai).option("tile", str(tile)).load(fasta))


SAM_FIELDS = ["qname", "flag", "contig", "pos", "mapq", "cigar", "mate_contig", "mate_pos", "tlen", "seq", "qual"]


def read_sam(spark: SparkSession, paths, sample: str, batch: str) -> DataFrame:
    """Alignment records of SAM text files, with NM and the read group of each record's RG tag
    (fields from the file's @RG header line)."""
    lines = spark.read.text(paths).withColumn("file", F.input_file_name())

    def header_field(tag):
        return F.regexp_extract("value", f"\\t{tag}:([^\\t]*)", 1)

    rgs = lines.where(F.col("value").startswith("@RG\t")).select(
        F.col("file").alias("rg_file"), header_field("ID").alias("rg_id"), header_field("LB").alias("rg_lb"),
        header_field("PL").alias("rg_pl"), header_field("SM").alias("rg_sm"), header_field("PU").alias("rg_pu"))
    body = lines.where(~F.col("value").startswith("@"))
    f = F.split("value", "\t")

    def star(i):
        return F.when(F.get(f, i) != "*", F.get(f, i))

    def zero(i):
        return F.when(F.get(f, i) != "0", F.get(f, i).cast("long"))

    # Optional fields follow the eleven mandatory ones; a tab always precedes a tag.
    nm = F.regexp_extract("value", r"\tNM:i:(-?\d+)", 1)
    rg = F.regexp_extract("value", r"\tRG:Z:([^\t]*)", 1)
    rnext = F.when(F.get(f, 6) == "=", star(2)).otherwise(star(6))
    recs = body.select(
        "file", F.lit(sample).alias("sample"), F.lit(batch).alias("batch"), F.get(f, 0).alias("qname"),
        F.get(f, 1).cast("int").alias("flag"), star(2).alias("contig"), zero(3).alias("pos"),
        F.get(f, 4).cast("int").alias("mapq"), star(5).alias("cigar"), rnext.alias("mate_contig"),
        zero(7).alias("mate_pos"), F.get(f, 8).cast("long").alias("tlen"), star(9).alias("seq"),
        star(10).alias("qual"), F.when(nm != "", nm.cast("int")).alias("nm"),
        F.when(rg != "", rg).alias("_rg"))
    out = recs.join(bounded_broadcast(rgs), (F.col("file") == F.col("rg_file")) & (F.col("_rg") == F.col("rg_id")),
                    "left")
    return out.select("sample", "batch", "qname", "flag", "contig", "pos", "mapq", "cigar", "mate_contig",
                      "mate_pos", "tlen", "seq", "qual", "nm", "rg_id", "rg_lb", "rg_pl", "rg_sm", "rg_pu")


def dot(c):
    """Null for a VCF missing value '.'."""
    return F.when(c != ".", c)


def _vcf_lines(spark, paths):
    return spark.read.text(paths).withColumn("file", F.input_file_name())


def read_vcf(spark: SparkSession, paths, batch: str):
    """(sites, calls) of multi-sample VCF text: the sample columns are unpivoted against the
    sample names of each file's #CHROM line (a small per-file table, broadcast)."""
    lines = _vcf_lines(spark, paths)
    head = lines.where(F.col("value").startswith("#CHROM")).select(
        "file", F.slice(F.split("value", "\t"), F.lit(10), F.size(F.split("value", "\t"))).alias("names"))
    data = lines.where(~F.col("value").startswith("#")).select("file", F.split("value", "\t").alias("f"))
    sites = data.select(
        F.get("f", 0).alias("contig"), F.get("f", 1).cast("long").alias("pos"), F.lit(batch).alias("batch"),
        dot(F.get("f", 2)).alias("vid"), F.get("f", 3).alias("ref"), F.get("f", 4).alias("alts"),
        dot(F.get("f", 5)).cast("double").alias("qual"), dot(F.get("f", 6)).alias("filter"),
        F.regexp_extract(F.get("f", 7), r"(?:^|;)DP=(\d+)", 1).alias("_dp"), "file", "f")
    sites = sites.withColumn("dp", F.when(F.col("_dp") != "", F.col("_dp").cast("int"))).drop("_dp")
    joined = sites.join(bounded_broadcast(head), "file")
    fmt = F.split(F.get("f", 8), ":")
    calls = joined.select("contig", "pos", "batch", "ref", "alts", fmt.alias("fmt"),
                          F.posexplode(F.slice("f", F.lit(10), F.size("f"))).alias("i", "v"), "names")
    vals = F.map_from_arrays("fmt", F.split("v", ":"))
    gt = vals["GT"]
    g = A.parse_gt(gt)
    calls = calls.select(
        "contig", "pos", "batch", "ref", "alts", F.get("names", F.col("i")).alias("sample"),
        A.gt_text(F.get(g, 0), F.get(g, 1), gt.contains("|")).alias("gt"), gt.contains("|").alias("phased"),
        dot(vals["DP"]).cast("int").alias("dp"), dot(vals["AD"]).alias("ad"),
        dot(vals["GQ"]).cast("int").alias("gq"), dot(vals["PL"]).alias("pl"),
        F.lit(None).cast("string").alias("no_call_reason"))
    return sites.drop("file", "f"), calls


def read_gvcfs(spark: SparkSession, paths, batch: str) -> DataFrame:
    """Records of single-sample gVCF text files gathered into one table (gVCF-record columns)."""
    lines = _vcf_lines(spark, paths)
    head = lines.where(F.col("value").startswith("#CHROM")).select(
        "file", F.get(F.split("value", "\t"), 9).alias("sample"))
    data = lines.where(~F.col("value").startswith("#")).select("file", F.split("value", "\t").alias("f"))
    j = data.join(bounded_broadcast(head), "file")
    vals = F.map_from_arrays(F.split(F.get("f", 8), ":"), F.split(F.get("f", 9), ":"))
    info_end = F.regexp_extract(F.get("f", 7), r"(?:^|;)END=(\d+)", 1)
    gt = vals["GT"]
    return j.select(
        "sample", F.lit(batch).alias("batch"), F.get("f", 0).alias("contig"), F.get("f", 1).cast("long").alias("pos"),
        F.when(info_end != "", info_end.cast("long")).otherwise(F.get("f", 1).cast("long")).alias("end"),
        F.get("f", 3).alias("ref"), F.get("f", 4).alias("alts"), dot(F.get("f", 5)).cast("double").alias("qual"),
        gt.alias("gt"), gt.contains("|").alias("phased"), dot(vals["DP"]).cast("int").alias("dp"),
        dot(vals["MIN_DP"]).cast("int").alias("min_dp"), dot(vals["AD"]).alias("ad"),
        dot(vals["GQ"]).cast("int").alias("gq"), dot(vals["PL"]).alias("pl"))
