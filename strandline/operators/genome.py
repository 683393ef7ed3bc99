"""Reference genome tiles: re-cutting to fixed tiles, per-bin composition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions import reads as R

GENOME_TILE = 10_000


def _pieces(tiles: DataFrame, size: int) -> DataFrame:
    """Input tiles cut at multiples of ``size``: contig, bin, piece start and sequence piece."""
    t = tiles.select("contig", "start", "seq",
                     (F.col("start") + F.length("seq") - 1).alias("end"))
    first = ((F.col("start") - 1) / size).cast("long")
    last = ((F.col("end") - 1) / size).cast("long")
    p = t.select("contig", "start", "end", "seq",
                 F.explode(F.sequence(first, last)).alias("bin"))
    lo = F.greatest(F.col("start"), F.col("bin") * size + 1)
    hi = F.least(F.col("end"), (F.col("bin") + 1) * size)
    return p.select("contig", "bin", lo.alias("piece_start"),
                    F.substring("seq", (lo - F.col("start") + 1).cast("int"),
                                (hi - lo + 1).cast("int")).alias("piece"))


def retile(tiles: DataFrame, size: int = GENOME_TILE) -> DataFrame:
    """Fixed tiles of ``size`` bases: contig, start, end, upper-case seq, masked and N counts.

    Pieces of input tiles are regrouped per output tile (a group is at most one
    tile's worth of sequence), so the result does not depend on the input tiling.
    """
    pieces = _pieces(tiles.dropDuplicates(["contig", "start"]), size)
    grouped = pieces.groupBy("contig", "bin").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("piece_start", "piece")))["piece"], "")
        .alias("raw"))
    return grouped.select(
        "contig", (F.col("bin") * size + 1).alias("start"),
        (F.col("bin") * size + F.length("raw")).alias("end"),
        F.upper("raw").alias("seq"),
        F.regexp_count("raw", F.lit("[a-z]")).cast("int").alias("masked"),
        R.count_bases("raw", "N").cast("int").alias("n_bases"))


def genome_problems(tiles: DataFrame, contigs: DataFrame) -> DataFrame:
    """Contigs whose tiled sequence length differs from the index, or that hold bad characters."""
    per = (tiles.dropDuplicates(["contig", "start"]).groupBy("contig")
           .agg(F.sum(F.length("seq")).alias("seq_length"),
                F.sum(F.regexp_count("seq", F.lit("[^ACGTNacgtn]"))).alias("bad_chars")))
    joined = contigs.select("contig", "length").join(per, "contig", "full")
    return joined.where(F.col("length").isNull() | F.col("seq_length").isNull()
                        | (F.col("length") != F.col("seq_length")) | (F.col("bad_chars") > 0))


def load_genome(tiles: DataFrame, contigs: DataFrame, size: int = GENOME_TILE,
                check: bool = True) -> DataFrame:
    """Fixed-size tiles of every index contig, after checking the sequence against the index."""
    if check:
        bad = genome_problems(tiles, contigs).limit(5).collect()
        if bad:
            raise ValueError(f"genome does not match its index: {bad}")
    return retile(tiles, size)


def bin_composition(tiles: DataFrame, size: int) -> DataFrame:
    """Per contig and ``size``-base bin: G/C bases and non-N bases (case-insensitive)."""
    pieces = _pieces(tiles.dropDuplicates(["contig", "start"]), size)
    return pieces.groupBy("contig", "bin").agg(
        F.sum(R.count_bases("piece", "GC")).cast("long").alias("gc"),
        F.sum(F.length("piece") - R.count_bases("piece", "N")).cast("long").alias("acgt"))
