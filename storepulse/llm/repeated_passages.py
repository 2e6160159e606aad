"""Passages that documents repeat from others, removed word by word.

A window is ``WINDOW`` consecutive words. Every word inside a window that also starts in a document with
a smaller id is removed. Three passes find those windows without shuffling all of them:

1. In each window the run of ``RUN`` words with the smallest hash stands for it, so equal windows have the
   same one. Each task counts these runs in a count-min sketch, once per document; the sketches are summed.
   A sketch can count too much, never too little.
2. Only windows whose run the sketch puts into two documents or more are grouped, by 128-bit hashes of
   their words. Runs in very many documents are grouped in parts first, so no window gathers in one task.
3. The covered words are taken out of the texts.

A null text has no words. Texts shorter than a window stay whole. Words are compared as they are. Rows of the same
id count as one document, the one with the smallest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.byte_text import blocks, mixed, run_hashes, word_hashes
from storepulse.llm.repeated_rows import one_row_each
from storepulse.llm.stage_tables import keep

WINDOW, RUN = 50, 25
ROWS = 2                      # independent counters of the sketch; the smaller one counts
PAGE = 1 << 16                # counters that are summed together
CHARS_PER_COUNTER = 10        # about one run in 80 characters is counted, so most counters stay free
MOST_PAGES = 1 << 13          # per row: 2 x 64 MB of broadcast marks; beyond, more windows are grouped in vain
FREQUENT = 200                # documents from which on a window is grouped in parts first
PARTS = 64


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window's text, first word and smallest run; and the hashes of all words."""
    words, before = word_hashes(texts)
    if len(words) < WINDOW:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64), words
    at = np.arange(len(words) - RUN + 1)
    least = mixed(run_hashes(words, at, at + RUN))
    span = 1
    while span < WINDOW - RUN + 1:  # the minimum over `span` runs gives that over twice as many
        step = min(span, WINDOW - RUN + 1 - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    first = np.flatnonzero(text[:len(text) - WINDOW + 1] == text[WINDOW - 1:])
    return text[first], first - before[text[first]], least[first], words


def _counters(runs: np.ndarray, row: int, pages: int) -> np.ndarray:
    """The counter of each run in one row of the sketch."""
    return (mixed(runs + np.uint64(row + 1)) >> np.uint64(32)) * np.uint64(pages * PAGE) >> np.uint64(32)


def _partial_sketches(pages: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.zeros(0, dtype=np.uint64)]
            for part in blocks(batch.column("text")):
                text, _, least, _ = _windows(part)
                fresh = np.ones(len(least), dtype=bool)  # neighbours mostly share their run
                fresh[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                pairs = np.stack([text[fresh].astype(np.uint64), least[fresh]], axis=1)
                runs.append(np.unique(pairs, axis=0)[:, 1] if len(pairs) else runs[0])
            runs = np.concatenate(runs)
            for row in range(ROWS):
                counter, times = np.unique(_counters(runs, row, pages), return_counts=True)
                page = (counter // PAGE).astype(np.int64)
                cuts = np.flatnonzero(np.diff(page, prepend=-1))
                places = (counter % PAGE).astype(np.uint16)
                times = np.minimum(times, 255).astype(np.uint8)
                ends = [*cuts[1:], len(page)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(page[cuts] + row * pages, pa.int64()),
                    pa.array([places[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    pa.array([times[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())],
                    ["page", "places", "times"])
    return count


def _merge(key: tuple, partial: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one page of all sketches and mark which counters say repeated, and which frequent."""
    total = np.zeros(PAGE, dtype=np.int64)
    for batch in partial:
        for places, times in zip(batch.column("places").to_pylist(), batch.column("times").to_pylist()):
            total[np.frombuffer(places, dtype=np.uint16)] += np.frombuffer(times, dtype=np.uint8)
    if total.max() > 1:
        yield pa.RecordBatch.from_arrays([
            pa.array([key[0].as_py()], pa.int64()), pa.array([np.packbits(total > 1).tobytes()], pa.binary()),
            pa.array([np.packbits(total >= FREQUENT).tobytes() if total.max() >= FREQUENT else None], pa.binary())],
            ["page", "repeated", "frequent"])


def _sketch(documents: DataFrame, pages: int) -> tuple[np.ndarray, np.ndarray]:
    """For every counter a bit that says repeated, and one that says frequent."""
    merged = (documents.select("text").mapInArrow(_partial_sketches(pages), "page long, places binary, times binary")
              .groupBy("page").applyInArrow(_merge, "page long, repeated binary, frequent binary"))
    marks = np.zeros((2, ROWS * pages, PAGE // 8), dtype=np.uint8)
    for row in merged.toLocalIterator(prefetchPartitions=True):
        marks[0, row["page"]] = np.frombuffer(row["repeated"], dtype=np.uint8)
        if row["frequent"]:
            marks[1, row["page"]] = np.frombuffer(row["frequent"], dtype=np.uint8)
    return marks[0].reshape(ROWS, -1), marks[1].reshape(ROWS, -1)


def _candidates(marks, pages: int):
    """Windows that the sketch takes for repeated: document, first word, hashes, whether frequent."""

    def marked(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
        every = np.ones(len(runs), dtype=bool)
        for row in range(ROWS):
            at = _counters(runs, row, pages)
            every &= (bits[row][at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1) > 0
        return every

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, frequent = marks.value
        for batch in batches:
            ids, at = batch.column("doc_id").to_numpy(), 0
            for part in blocks(batch.column("text")):
                text, first, least, words = _windows(part)
                hit = marked(repeated, least)
                text, first, least = text[hit], first[hit], least[hit]
                if len(text):
                    _, before = word_hashes(part)
                    start = before[text] + first
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[at + text], pa.int64()), pa.array(first, pa.int32()),
                        pa.array(run_hashes(words, start, start + WINDOW).view(np.int64)),
                        pa.array(run_hashes(mixed(words), start, start + WINDOW, 0xD6E8FEB86659FD93).view(np.int64)),
                        pa.array(marked(frequent, least))], ["doc_id", "first", "hash_1", "hash_2", "frequent"])
                at += len(part)
    return find


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``doc_id, first``: windows, by the number of their first word, that also start in an earlier document."""
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    pages = min(MOST_PAGES, chars // CHARS_PER_COUNTER // PAGE + 1)
    marks = documents.sparkSession.sparkContext.broadcast(_sketch(documents, pages))
    windows = documents.select("doc_id", "text").mapInArrow(
        _candidates(marks, pages), "doc_id long, first int, hash_1 long, hash_2 long, frequent boolean")
    part = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(-1)
    earliest = F.min("doc_id").over(Window.partitionBy("hash_1", "hash_2", "part"))
    # A window that is not the earliest of its part is decided; the earliest of each part of a frequent one isn't yet.
    judged = (windows.withColumn("part", part).withColumn("earliest", earliest)
              .withColumn("open", F.col("doc_id") == F.col("earliest")).where("NOT open OR frequent"))
    judged = keep(judged.select("doc_id", "first", F.when(F.col("open"), F.col("hash_1")).alias("hash_1"),
                                F.when(F.col("open"), F.col("hash_2")).alias("hash_2")), "repeated-windows")
    left = judged.where(F.col("hash_1").isNotNull())
    owner = left.groupBy("hash_1", "hash_2").agg(F.min("doc_id").alias("owner"))
    return judged.where(F.col("hash_1").isNull()).select("doc_id", "first").union(
        left.join(owner, ["hash_1", "hash_2"]).where("doc_id > owner").select("doc_id", "first"))


def _without(texts: pa.Array, firsts: pa.Array) -> pa.Array:
    """Each text's number of words, how many the windows cover, and the others joined by spaces."""
    sizes, removed, kept = [], [], []
    for text, first in zip(texts.cast(pa.binary()), firsts):
        words = (text.as_py() or b"").split()
        sizes.append(len(words))
        if first.is_valid and len(first):
            at = first.values.to_numpy()
            edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + WINDOW, minlength=len(words) + 1)
            covered = np.cumsum(edges[:-1]) > 0
            words = [words[i] for i in np.flatnonzero(~covered)]
        removed.append(sizes[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents' ids with ``n_words, n_removed`` and ``kept``, the text that is left."""
    documents = one_row_each(documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text"))
    covered = repeated_windows(documents).groupBy("doc_id").agg(F.collect_list("first").alias("firsts"))
    cut = F.arrow_udf(_without, "n_words long, n_removed long, kept string")
    return documents.join(covered, "doc_id", "left").select("doc_id", cut("text", "firsts").alias("_")).select("doc_id", "_.*")


def repeat_report(documents: DataFrame) -> DataFrame:
    """One row per document: words, removed words, and the SHA-256 of what is left."""
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
