"""Allele typing and genotype text as Spark column expressions.

An ALT is typed against REF after removing shared trailing, then shared
leading bases while both alleles are longer than one base.  Trimming removes
the same number of bases from both, so:

* different lengths      -> ``indel``
* equal lengths, exactly one differing position -> ``snp``
* equal lengths, more differing positions       -> ``mnp``

For equal-length strings the Levenshtein distance is 1 exactly when one
position differs, which lets the built-in ``levenshtein`` decide SNP vs MNP
without walking characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ALT kinds in the order the reports use them.
KINDS = ("snp", "mnp", "indel", "other", "overlap", "ref")
# Base pairs that make a substitution a transition (purine<->purine, pyrimidine<->pyrimidine).
TRANSITIONS = ("A>G", "G>A", "C>T", "T>C")
# The twelve single-base substitution types, ordered by REF then ALT base.
SUBSTITUTIONS = ("A>C", "A>G", "A>T", "C>A", "C>G", "C>T",
                 "G>A", "G>C", "G>T", "T>A", "T>C", "T>G")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def alt_list(alts="alts") -> Column:
    """The ALT list spelled by a comma-joined text field."""
    return F.split(_c(alts), ",")


def allele_kind(ref, alt) -> Column:
    """Kind of one ALT against REF: snp, mnp, indel, other, overlap or ref."""
    r, a = F.upper(_c(ref)), F.upper(_c(alt))
    return (F.when(a == F.lit("*"), F.lit("overlap"))
            .when(a.startswith("<") | ~a.rlike("^[ACGTN]+$"), F.lit("other"))
            .when(a == r, F.lit("ref"))
            .when(F.length(r) != F.length(a), F.lit("indel"))
            .when(F.levenshtein(r, a) == 1, F.lit("snp"))
            .otherwise(F.lit("mnp")))


def snp_change(ref, alt) -> Column:
    """'R>A' from the trimmed single bases of a SNP ALT (upper case); null for other kinds."""
    r, a = F.upper(_c(ref)), F.upper(_c(alt))
    differing = F.filter(
        F.arrays_zip(F.split(r, "").alias("rb"), F.split(a, "").alias("ab")),
        lambda s: s["rb"] != s["ab"])
    first = F.get(differing, 0)
    multi_base = F.concat_ws(">", first["rb"], first["ab"])
    return (F.when(allele_kind(ref, alt) != F.lit("snp"), F.lit(None).cast("string"))
            .when(F.length(r) == 1, F.concat_ws(">", r, a))
            .otherwise(multi_base))


def is_transition(change) -> Column:
    return _c(change).isin(*TRANSITIONS)


def record_kinds(ref="ref", alts="alts") -> Column:
    """Array of the kinds of a record's ALTs, in ALT order."""
    return F.transform(alt_list(alts), lambda a: allele_kind(_c(ref), a))


def in_snp_set(kinds="kinds") -> Column:
    """The SNP set holds records none of whose ALTs is an indel."""
    return ~F.exists(_c(kinds), lambda k: k == F.lit("indel"))


def in_indel_set(kinds="kinds") -> Column:
    """The indel set holds records none of whose ALTs is a SNP."""
    return ~F.exists(_c(kinds), lambda k: k == F.lit("snp"))


def variant_set_names(kinds="kinds") -> Column:
    """Array of the sets ('snp', 'indel') a record belongs to; explode it to fan out."""
    return F.filter(F.array(F.when(in_snp_set(kinds), F.lit("snp")),
                            F.when(in_indel_set(kinds), F.lit("indel"))),
                    lambda s: s.isNotNull())


def parse_gt(gt="gt") -> Column:
    """Two-element array<int> of the allele indexes in a VCF GT text; '.' is null."""
    parts = F.split(_c(gt), "[/|]")
    return F.transform(parts, lambda x: F.when(x == F.lit("."), F.lit(None).cast("int"))
                       .otherwise(x.try_cast("int")))


def gt_text(a1, a2, phased) -> Column:
    """GT text from two allele indexes: '.' for null, '|' when phased, else '/'."""
    def txt(a):
        return F.coalesce(_c(a).cast("string"), F.lit("."))
    return F.concat(txt(a1), F.when(_c(phased), F.lit("|")).otherwise(F.lit("/")), txt(a2))


def int_list(text) -> Column:
    """array<int> from a comma-joined integer list text; '.' elements are null."""
    return F.transform(F.split(_c(text), ","),
                       lambda x: F.when(x == F.lit("."), F.lit(None).cast("int"))
                       .otherwise(x.try_cast("int")))
