"""Bottom-k fingerprints of texts.

A fingerprint is the sorted list of the ``SKETCH_SIZE`` smallest distinct hashes of a text's
shingles (five consecutive words; a shorter text is one shingle). Two fingerprints estimate how
alike their texts are, how much of one is in the other, and how many distinct shingles there are.
Merging fingerprints gives exactly the fingerprint of all their shingles together.

A null text or one without words has an empty fingerprint. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def smallest(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The fingerprint that a list of shingle hashes gives."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def with_fingerprint(frame: DataFrame, text: str, name: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``array<bigint>`` column ``name``."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE), "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(1)))
    shingles = F.transform(starts, lambda at: F.xxhash64(F.slice("_words", at, SHINGLE_WORDS)))
    return (frame.withColumn("_words", words)
            .withColumn(name, F.when(F.size("_words") > 0, smallest(shingles, size))
                        .otherwise(F.array().cast("array<bigint>")))
            .drop("_words"))


def merged(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated shared share of all distinct shingles (0 to 1); 1 for two empty fingerprints."""
    both = merged(left, right, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(left, right)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(sketch, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / reach)


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``part``'s distinct shingles that ``whole`` has too; 1 for an empty part."""
    shared = resemblance(part, whole, size) * distinct_shingles(merged(part, whole, size), size)
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), shared / distinct_shingles(part, size)))


def merge_groups(frame: DataFrame, group: str, sketch: str, size: int = SKETCH_SIZE, fan_in: int = 512) -> DataFrame:
    """One fingerprint per value of ``group``, however many rows it has.

    Each pass merges about ``fan_in`` fingerprints at a time, so a group with most of the rows is
    spread over many tasks until few fingerprints are left.
    """
    parts = frame.select(F.col(group).alias("_group"), F.col(sketch).alias("_sketch"))
    together = smallest(F.flatten(F.collect_list("_sketch")), size).alias("_sketch")
    left = parts.groupBy("_group").count().agg(F.max("count")).first()[0] or 0
    while left > fan_in:
        left = -(-left // fan_in)
        parts = parts.groupBy("_group", F.pmod(F.xxhash64("_sketch"), F.lit(left)).alias("_part")).agg(together)
    return parts.groupBy("_group").agg(together).select(
        F.col("_group").alias(group), F.col("_sketch").alias(sketch))


def as_text(sketch: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """One row per document: its fingerprint as text, and its estimated number of distinct shingles."""
    return with_fingerprint(documents.select("doc_id", "text"), "text", "sketch").select(
        "doc_id", as_text(F.col("sketch")).alias("fingerprint"), distinct_shingles(F.col("sketch")).alias("n_shingles"))
