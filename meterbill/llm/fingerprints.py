"""Document fingerprints: the k smallest hashes of a text's word shingles.

Sketches of parts merge into the sketch of the whole, and two sketches estimate
how much their texts resemble or contain each other. With up to k distinct
shingles a sketch is complete and the estimates are exact; beyond, the error of
a resemblance is about ``sqrt(r * (1 - r) / k)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
SIZE = 128
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hashes have 48 bits, kept as numbers from 0 up.
_SPACE = 2.0**48


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """Hashes of all runs of ``words`` words, repeated ones included.

    Words are split at ASCII white space and compared without regard to the case
    of A-Z. A text with fewer words is one shingle; without words, there is none.
    """
    found = F.split(F.trim(F.translate(F.coalesce(text, F.lit("")), _UPPER + "\t\n\x0b\x0c\r", _LOWER + " " * 5)), " +")
    hashes = F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w))
    # Inside the outer transform, h is the finished array; a plain reference would be worked out again for each run.
    return F.flatten(F.transform(F.array(hashes), lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(h) - (words - 1), F.lit(1))),
                    lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(h, i, words)), 16)))))


def sketch(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The ``size`` smallest distinct shingle hashes, ascending."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, words))), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both texts; 1 if neither has any."""
    union = merge(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.greatest(F.size(union), F.lit(1)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles behind a sketch; exact below ``size``."""
    largest = F.greatest(F.array_max(a), F.lit(1))
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * F.lit(_SPACE) / largest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if it has none."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), common / F.greatest(distinct_shingles(a, size), F.lit(1.0))))


def as_text(a: Column) -> Column:
    """Sketch as text: 12 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 12, "0")), "")


def fingerprint(documents: DataFrame, size: int = SIZE, words: int = WORDS) -> DataFrame:
    """doc_id and sketch of every row of ``documents`` (doc_id, text).

    A NULL or empty text has an empty sketch, and equal texts have equal
    sketches. Other columns are ignored, repeated rows are returned each time.
    """
    return documents.select("doc_id", sketch(F.col("text"), size, words).alias("sketch"))
