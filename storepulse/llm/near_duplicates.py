"""Near copies among texts.

A text is the weighted set of its shingles: five consecutive words (a shorter text is one shingle),
weighing 1 plus the logarithm of how often they occur. ProbMinHash signatures estimate how alike two
such sets are: every shingle arrives at the signature's places like a Poisson process with its weight
as the rate, and each place keeps the shingle that came first. Texts that agree in a whole band of
places are compared by their shingles, and are near copies from a Jaccard similarity of 0.8 on.

Large groups of copies never become all their pairs. Equal texts are represented by one of them. In
each band, texts are first compared with the one of smallest id. Where that leaves a band in different
groups, its texts are compared across groups if they share one of their rarest shingles, as near copies must.

A text without words is a copy of none. Case matters for letters outside A to Z only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from storepulse.llm.byte_text import blocks, mixed, run_hashes, word_hashes
from storepulse.llm.components import connected
from storepulse.llm.repeated_rows import one_row_each
from storepulse.llm.stage_tables import keep

SHINGLE_WORDS = 5
SIMILAR = 0.8
PLACES, BAND = 256, 8  # texts that are 0.8 alike share a band with probability 0.997


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as 40-bit hashes, the text of each, and how often it occurs there."""
    words, before = word_hashes(texts, fold=True)
    counts = np.diff(before)
    number = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), number)
    starts = np.arange(len(text)) + np.repeat(before[:-1] - (np.cumsum(number) - number), number)
    ends = np.minimum(starts + SHINGLE_WORDS, np.repeat(before[1:], number))
    hashes = mixed(run_hashes(words, starts, ends)) >> np.uint64(24)
    found, times = np.unique(text << np.uint64(40) | hashes, return_counts=True)
    return found & np.uint64((1 << 40) - 1), (found >> np.uint64(40)).astype(np.int64), times


def signatures(shingles: np.ndarray, text: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash signature of each text: for each of ``PLACES`` the shingle that arrived first.

    The arrivals of a shingle visit every place once, at growing times. A shingle stops as soon as its
    next arrival is later than the first arrival at every place of its text.
    """
    first = np.full(texts * PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)  # time in the upper, shingle in the lower half
    seed = mixed(shingles + np.uint64(1))
    place, step = (seed & np.uint64(PLACES - 1)).astype(np.int64), (seed >> np.uint64(20)).astype(np.int64) & (PLACES - 1) | 1
    time, low = np.zeros(len(shingles)), shingles & np.uint64(0xFFFFFFFF)
    for arrival in range(PLACES):
        chance = (mixed(seed + np.uint64(arrival)) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
        time = time - np.log1p(-chance) / (weight * (PLACES - arrival))
        latest = np.ascontiguousarray((first.reshape(texts, PLACES).max(axis=1) >> np.uint64(32)).astype(np.uint32))
        stamp = time.astype(np.float32).view(np.uint32)
        going = stamp < latest[text]
        if not going.any():
            break
        seed, place, step, time, low, text, weight, stamp = (
            x[going] for x in (seed, place, step, time, low, text, weight, stamp))
        np.minimum.at(first, text * PLACES + place, stamp.astype(np.uint64) << np.uint64(32) | low)
        place = place + step & PLACES - 1
    return (first & np.uint64(0xFFFFFFFF)).reshape(texts, PLACES)


def _lists(values: list[np.ndarray], counts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list for each count, filled from the values in order."""
    offsets = np.concatenate([[0], *counts]).cumsum()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, kind.to_pandas_dtype()), *values]), kind))


def bands(texts: pa.Array) -> pa.Array:
    """Arrow function: a key for each band of the text's signature; none for a text without words."""
    keys, counts = [], []
    salt = mixed(np.arange(1, PLACES // BAND + 1, dtype=np.uint64))
    odd = mixed(np.arange(101, 101 + BAND, dtype=np.uint64)) | np.uint64(1)
    for part in blocks(texts):
        shingles, text, times = _shingles(part)
        full = np.bincount(text, minlength=len(part)) > 0
        found = signatures(shingles, text, 1 + np.log(times), len(part))[full]
        keys.append(mixed((mixed(found).reshape(-1, PLACES // BAND, BAND) * odd).sum(axis=2, dtype=np.uint64) + salt)
                    .view(np.int64).ravel())
        counts.append(full * (PLACES // BAND))
    return _lists(keys, counts, pa.int64())


def shingle_sets(texts: pa.Array) -> pa.Array:
    """Arrow function: the distinct shingles of each text as 32-bit hashes."""
    sets, counts = [], []
    for part in blocks(texts):
        shingles, text, _ = _shingles(part)
        sets.append((shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
        counts.append(np.bincount(text, minlength=len(part)))
    return _lists(sets, counts, pa.int32())


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) whose shingle sets are alike enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(shared >= SIMILAR * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _sharing_rare_shingles(sets: DataFrame) -> DataFrame:
    """Pairs of texts from different components that can be alike enough; no such pair is missing.

    Shingles stand in one order for all texts, rare ones first. Two texts as alike as ``SIMILAR`` share so
    many that the first shared one comes early in both; what edits changed is rare and takes those places.
    """
    each = sets.select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    # A shingle of one text only takes a place among the first, but leads nowhere.
    ranked = each.join(common, "shingle", "left").withColumn("place", F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.coalesce("texts", F.lit(1)), "shingle")))
    first = keep(ranked.where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * SIMILAR - 1e-9) + 1) & F.col("texts").isNotNull())
                 .select("doc_id", "component", "n", "shingle", "place"), "rare-shingles")
    a, b = first.alias("a"), first.alias("b")
    shared = F.ceil((F.col("a.n") + F.col("b.n")) * (SIMILAR / (1 + SIMILAR)) - 1e-9)
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
                   & (F.col("a.doc_id") > F.col("b.doc_id")) & (F.col("a.place") <= F.col("a.n") - shared + 1)
                   & (F.col("b.place") <= F.col("b.n") - shared + 1))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())


def group_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, group_id``: the smallest id of the group of near copies that a document belongs to.

    Each id may stand in one row only.
    """
    documents = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    keys = F.arrow_udf(bands, ArrayType(LongType()))("text")
    signed = keep(documents.select("doc_id", F.sha2("text", 256).alias("content"), keys.alias("bands")), "signatures")
    classes = signed.where(F.size("bands") > 0).groupBy("content").agg(
        F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"))
    banded = classes.select(F.col("first").alias("doc_id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    members = keep(banded.join(shared.select("band", "head"), "band"), "shared-bands")
    texts = documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = keep(texts.select("doc_id", F.arrow_udf(shingle_sets, ArrayType(IntegerType()))("text").alias("shingles")),
                "shingle-sets")

    with_head = members.where("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()
    links = keep(_similar(with_head, sets), "copies-of-heads")
    groups = connected(links)
    placed = members.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "band", "head", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    torn = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = placed.join(torn.select("band"), "band", "left_semi").select("doc_id", "component").distinct()
    across = _sharing_rare_shingles(sets.join(apart, "doc_id"))
    more = keep(_similar(across, sets), "copies-across-groups")
    if not more.isEmpty():
        groups = connected(links.union(more))

    firsts = classes.select("content", "first")
    copies = signed.join(firsts, "content", "left").select("doc_id", F.coalesce("first", "doc_id").alias("first"))
    return copies.join(groups, F.col("first") == F.col("id"), "left").select(
        "doc_id", F.least("doc_id", F.coalesce("component", "first")).alias("group_id"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without all but the first of each group of near copies; rows of the same id count as one."""
    documents = one_row_each(documents)
    copies = group_copies(documents).where("doc_id <> group_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def copy_report(documents: DataFrame) -> DataFrame:
    """One row per document: its group of near copies and whether it stays; rows of the same id count as one."""
    return group_copies(one_row_each(documents.select("doc_id", "text"))).withColumn("kept", F.col("doc_id") == F.col("group_id"))
