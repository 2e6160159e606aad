"""Words of documents that also stand in benchmark items, found by winnowing.

A window is ``WINDOW`` consecutive words of an item; an item of fewer words is one window. Every run of half
a window's words has a hash, and the smallest hash in a window is its fingerprint. Equal windows have equal
fingerprints, so no shared window is missed:

1. The items' windows and fingerprints are written, and the fingerprints are marked in a table of bits.
2. Documents are read once. A hit on a marked fingerprint is extended to the windows that it stands for.
3. These windows meet the items' by 128-bit hashes of their words, and give the hit words and items.

The bit table takes at most ``MOST_BITS`` bits, however many items there are. It only saves work: where it
marks too much, more windows take part in the join, which decides.

Words are runs of letters, digits and characters beyond ASCII, with A to Z read as a to z. Each row is judged
by itself, also where ids repeat or are null. A null or empty text has no words. Windows of items without an
id count as hits but name no item. Other columns take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.byte_text import PUNCTUATION, blocks, mixed, run_hashes, word_hashes
from storepulse.llm.stage_tables import keep

WINDOW = 10
MOST_BITS = 1 << 28  # 32 MB, enough for the fingerprints of some 50 million words of benchmark texts
FOUND = "n_words long, windows array<struct<size:int, mark:long, hash_1:long, hash_2:long, firsts:array<int>>>"


def _unused(lanes: int) -> int:
    """How many low bits of a fingerprint take no part in naming its place in a table of so many 64-bit numbers."""
    return 65 - (64 * lanes).bit_length()


def _marked(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which fingerprints the table has a bit for."""
    at = marks >> np.uint64(_unused(len(bits)))
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)) > 0


def _windows(words: np.ndarray, before: np.ndarray, size: int, bits: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Text, first word and fingerprint of each window of ``size`` words, of those with a marked one if ``bits`` are given."""
    none = np.zeros(0, dtype=np.int64)
    if len(words) < size:
        return none, none, none.astype(np.uint64)
    run = (size + 1) // 2
    at = np.arange(len(words) - run + 1)
    marks = hashes = mixed(run_hashes(words, at, at + run))
    for shift in range(1, size - run + 1):
        marks = np.minimum(marks[:-1], hashes[shift:])
    marks = mixed(marks)  # smallest hashes are small numbers; spread them over the table of bits
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    whole = text[:len(marks)] == text[size - 1:]
    if bits is not None:
        changes = np.flatnonzero(np.diff(marks, prepend=~marks[:1]))  # neighbours mostly share their fingerprint
        whole &= np.repeat(_marked(bits, marks[changes]), np.diff(changes, append=len(marks)))
    first = np.flatnonzero(whole)
    return text[first], first, marks[first]


def _found(sizes: list[int], bits=None):
    """Arrow function: words of each text, and its distinct windows of the given sizes with all places where they start.

    Without ``bits`` it reads items, whose windows are of one size: the largest that they have words for.
    """

    def read(texts: pa.Array) -> pa.Array:
        known = bits.value if bits is not None else None
        counts, found, at = [np.zeros(0, dtype=np.int64)], [], 0
        for part in blocks(texts):
            words, before = word_hashes(part, fold=True, separator=PUNCTUATION)
            length = np.diff(before)
            counts.append(length)
            for size in sizes:
                text, first, marks = _windows(words, before, size, known)
                if known is None:
                    fits = (length[text] == size) | (size == WINDOW)
                    text, first, marks = text[fits], first[fits], marks[fits]
                found.append((at + text, np.full(len(text), size), first - before[text], marks,
                              run_hashes(words, first, first + size),
                              run_hashes(mixed(words), first, first + size, 0xD6E8FEB86659FD93)))
            at += len(part)
        if found:
            text, size, first, mark, hash_1, hash_2 = map(np.concatenate, zip(*found))
        else:
            text = size = first = np.zeros(0, dtype=np.int64)
            mark = hash_1 = hash_2 = np.zeros(0, dtype=np.uint64)
        order = np.lexsort((first, hash_2, hash_1, size, text))
        text, size, first, mark, hash_1, hash_2 = (v[order] for v in (text, size, first, mark, hash_1, hash_2))
        new = np.ones(len(text), dtype=bool)
        new[1:] = np.any([v[1:] != v[:-1] for v in (text, size, hash_1, hash_2)], axis=0)
        start = np.flatnonzero(new)
        firsts = pa.ListArray.from_arrays(pa.array(np.append(start, len(text)), pa.int32()), pa.array(first, pa.int32()))
        distinct = pa.StructArray.from_arrays(
            [pa.array(size[start], pa.int32()), *(pa.array(v[start].view(np.int64)) for v in (mark, hash_1, hash_2)), firsts],
            ["size", "mark", "hash_1", "hash_2", "firsts"])
        ends = np.searchsorted(text[start], np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()),
                                           pa.ListArray.from_arrays(pa.array(ends, pa.int32()), distinct)],
                                          ["n_words", "windows"])

    return F.arrow_udf(read, FOUND)


def _bit_table(marks: DataFrame) -> np.ndarray:
    """A bit for each of the items' fingerprints, 64 bits to a number; one in 16 is set at most, until the table is full-sized."""
    lanes = min(MOST_BITS, 1 << max(12, (16 * marks.count()).bit_length())) // 64
    place = F.shiftrightunsigned("mark", _unused(lanes))
    filled = (marks.select(place.alias("place")).groupBy(F.shiftrightunsigned("place", 6).alias("lane"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("bits")).toArrow())
    table = np.zeros(lanes, dtype=np.uint64)
    table[filled["lane"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return table


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, spans`` and ``items``.

    ``spans`` holds first word and end (one word behind the last) of each place where a window of an item stands, in
    order; they may overlap. ``items`` holds the sorted ids, as text, of the items with such windows.
    """
    found = _found(list(range(1, WINDOW + 1)))
    items = keep(benchmark.select("item_id", F.explode(found("text")["windows"]).alias("_")).select("item_id", "_.*"),
                 "benchmark-windows")
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())
    bits = documents.sparkSession.sparkContext.broadcast(_bit_table(items.select("mark")))
    read = keep(documents.select("doc_id", _found(sizes, bits)("text").alias("_")).select(
        "doc_id", "_.*", F.monotonically_increasing_id().alias("row")), "document-windows")
    window = ["size", "hash_1", "hash_2"]
    holders = items.groupBy(*window).agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    hits = (read.select("row", F.explode("windows").alias("_")).select("row", "_.*").join(
        holders.withColumn("items", F.array_sort("items")), window).groupBy("row").agg(
        F.flatten(F.collect_list(F.transform("firsts", lambda at: F.struct(at.alias("first"), (at + F.col("size")).alias(
            "end"))))).alias("spans"), F.flatten(F.collect_set("items")).alias("items")))
    return read.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce(F.array_sort("spans"), F.array()).alias("spans"),
        F.coalesce(F.array_sort(F.array_distinct("items")), F.array()).alias("items"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words that stand in benchmark items, number of these items and the SHA-256 of their ids."""
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda so_far, span: F.struct(
            F.greatest(so_far["end"], span["end"]).alias("end"),
            (so_far["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(so_far["end"], span["first"]))).alias("words")),
        lambda so_far: so_far["words"].cast("long"))
    return find_benchmark_text(documents, benchmark).select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
