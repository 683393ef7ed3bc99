"""CIGAR parsing and SAM flag bits as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLAG_PAIRED = 0x1
FLAG_PROPER = 0x2
FLAG_UNMAPPED = 0x4
FLAG_MATE_UNMAPPED = 0x8
FLAG_REVERSE = 0x10
FLAG_MATE_REVERSE = 0x20
FLAG_FIRST = 0x40
FLAG_SECOND = 0x80
FLAG_SECONDARY = 0x100
FLAG_QCFAIL = 0x200
FLAG_DUPLICATE = 0x400
FLAG_SUPPLEMENTARY = 0x800


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def has_flag(bits: int, flag="flag") -> Column:
    return (_c(flag).bitwiseAND(F.lit(bits))) != 0


def lacks_flags(bits: int, flag="flag") -> Column:
    return (_c(flag).bitwiseAND(F.lit(bits))) == 0


def op_length_sum(cigar, ops: str) -> Column:
    """Sum of the lengths of CIGAR operations whose letter is in ``ops``."""
    lengths = F.regexp_extract_all(_c(cigar), F.lit(f"(\\d+)[{ops}]"), 1)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))


def ref_length(cigar="cigar") -> Column:
    """Reference bases spanned: M, D, N, = and X lengths."""
    return op_length_sum(cigar, "MDN=X")


def query_length(cigar="cigar") -> Column:
    """Query bases consumed: M, I, S, = and X lengths."""
    return op_length_sum(cigar, "MIS=X")


def cigar_ops(cigar="cigar") -> Column:
    """array<struct<len:long, op:string>> of the CIGAR operations in order."""
    lens = F.regexp_extract_all(_c(cigar), F.lit(r"(\d+)[MIDNSHP=X]"), 1)
    ops = F.regexp_extract_all(_c(cigar), F.lit(r"\d+([MIDNSHP=X])"), 1)
    return F.transform(F.arrays_zip(lens.alias("len"), ops.alias("op")),
                       lambda s: F.struct(s["len"].cast("long").alias("len"), s["op"].alias("op")))


def cigar_steps(cigar="cigar") -> Column:
    """Each operation with the reference and query offsets at which it starts.

    Returns array<struct<len, op, r_off, q_off>>: ``r_off`` counts reference bases
    (M, D, N, =, X) before the operation and ``q_off`` query bases (M, I, S, =, X).
    """
    ops = cigar_ops(cigar)
    init = F.struct(F.lit(0).cast("long").alias("r"), F.lit(0).cast("long").alias("q"),
                    F.array().cast("array<struct<len:bigint,op:string,r_off:bigint,q_off:bigint>>")
                    .alias("out"))

    def step(acc, o):
        rec = F.struct(o["len"].alias("len"), o["op"].alias("op"),
                       acc["r"].alias("r_off"), acc["q"].alias("q_off"))
        r_adv = F.when(o["op"].isin("M", "D", "N", "=", "X"), o["len"]).otherwise(0)
        q_adv = F.when(o["op"].isin("M", "I", "S", "=", "X"), o["len"]).otherwise(0)
        return F.struct((acc["r"] + r_adv).alias("r"), (acc["q"] + q_adv).alias("q"),
                        F.array_append(acc["out"], rec).alias("out"))

    return F.aggregate(ops, init, step)["out"]


def leading_clip(cigar="cigar") -> Column:
    """Soft and hard clip length at the CIGAR's start."""
    m = F.regexp_extract(_c(cigar), r"^((?:\d+[SH])*)", 1)
    return op_length_sum(m, "SH")


def trailing_clip(cigar="cigar") -> Column:
    """Soft and hard clip length at the CIGAR's end."""
    m = F.regexp_extract(_c(cigar), r"((?:\d+[SH])*)$", 1)
    return op_length_sum(m, "SH")
