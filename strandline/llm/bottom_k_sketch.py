"""Bottom-k sketches of word shingles, in built-in Spark functions only.

A sketch is the ``k`` smallest distinct 64-bit hashes of a text's shingles, ascending.
Sketches of parts merge into the sketch of the whole, and two of them estimate how alike
two texts are, how much of one is in the other, and how many shingles a text has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hashes are signed, so a sketch holds the share of [-2**63, 2**63) that its largest hash marks off.
HASHES = 2.0 ** 64


def sketch(text: Column, k: int = 128, shingle_words: int = 5) -> Column:
    """Sketch of a text: an ascending array of longs.

    Words are runs without white space, as they stand.  A text shorter than a shingle is
    one shingle; null, empty and blank texts give an empty sketch.  Every word of a text of
    any length takes part.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def of(found: Column) -> Column:
        last = F.greatest(F.size(found) - shingle_words, F.lit(0))
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *(F.get(found, i + j) for j in range(shingle_words))))
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)

    # The one-element array binds the words, so that they are split once and not once per shingle.
    return F.element_at(F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, of(w)).otherwise(
        F.array().cast("array<long>"))), 1)


def merge(*sketches: Column, k: int = 128) -> Column:
    """Sketch of the shingles of all parts together; shingles across the seams are in none."""
    return F.slice(F.sort_array(reduce(F.array_union, sketches)), 1, k)


def resemblance(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of common shingles among all of both; 1 for two empty sketches."""
    both = merge(a, b, k=k)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = 128) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of the shingles of ``a`` that are also in ``b``; 1 if ``a`` has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k=k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def to_text(a: Column) -> Column:
    """The sketch as text, 16 hexadecimal digits a hash; equal sketches give equal texts."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
