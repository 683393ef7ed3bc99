"""Read-level expressions: Phred+33 decoding, base composition, reverse complement."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _escape(ch: str) -> str:
    return "\\" + ch if ch in "\\^-[]" else ch


def phred_class(lo: int | None = None, hi: int | None = None) -> str:
    """Regex character class of Phred+33 codes with lo <= Q <= hi (printable range)."""
    lo_code = 33 + (0 if lo is None else lo)
    hi_code = 126 if hi is None else 33 + hi
    lo_code, hi_code = max(lo_code, 33), min(hi_code, 126)
    return "[" + _escape(chr(lo_code)) + "-" + _escape(chr(hi_code)) + "]"


def count_quals_below(qual, q: int) -> Column:
    """Number of bases whose Phred quality is below ``q``."""
    return F.regexp_count(_c(qual), F.lit(phred_class(0, q - 1))).cast("int")


def count_quals_at_least(qual, q: int) -> Column:
    """Number of bases whose Phred quality is at least ``q``."""
    return F.regexp_count(_c(qual), F.lit(phred_class(q, None))).cast("int")


def count_bases(seq, bases: str) -> Column:
    """Number of characters of ``seq`` among ``bases`` (case-insensitive)."""
    cls = "[" + "".join(sorted(set(bases.upper() + bases.lower()))) + "]"
    return F.regexp_count(_c(seq), F.lit(cls)).cast("int")


def phred_sum(qual, min_q: int = 0) -> Column:
    """Sum of Phred values of the bases with quality at least ``min_q``."""
    return F.aggregate(
        F.split(_c(qual), ""), F.lit(0).cast("long"),
        lambda acc, ch: acc + F.when(F.ascii(ch) - 33 >= min_q, F.ascii(ch) - 33).otherwise(0))


def reverse_complement(seq) -> Column:
    """Reverse complement, keeping case; N and other characters map to themselves."""
    return F.reverse(F.translate(_c(seq), "ACGTacgt", "TGCAtgca"))


def read_name_core(name) -> Column:
    """Read name cut at its first white space, without a trailing '/1' or '/2'."""
    head = F.regexp_extract(_c(name), r"^(\S*)", 1)
    return F.regexp_replace(head, r"/[12]$", "")
