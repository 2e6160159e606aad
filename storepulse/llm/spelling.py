"""Words that differ by one letter, and the common word that each rare one is probably a variant of.

One inserted, deleted or replaced character changes a word's letter counts by a squared distance of two at most.
Products of letter-count matrices give these distances for whole blocks of words; only pairs within two are
compared letter by letter.

A pair differs in one half only, so both words share the other half. Words therefore meet in blocks of about
``BLOCK`` words with equal halves and adjacent lengths, and the work grows with the number of words, not with its
square. Where more words than that share one half, they are dealt into tiles, and each pair of tiles is a block.

Words are runs of Latin letters, at least ``LEAST_LENGTH`` characters long and used ``LEAST_USES`` times, with A to Z
read as a to z. Each row of documents counts, also where ids repeat. Null and empty texts have no words. Other
columns take no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.byte_text import blocks
from storepulse.llm.stage_tables import keep

LEAST_LENGTH, LEAST_USES = 6, 5
STRONGER = 5                 # a form is used this many times as often as its variant
BLOCK = 2048
CLASSES = 64                 # letters are counted by code point modulo this; distances can only shrink by it
SLICE = 512                  # rows of a block whose distances are held at once
HELD = 400_000               # distinct words counted before they are passed on
WORD = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LEAST_LENGTH)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(uses, pa.string()), pa.array(uses.values(), pa.int64())], ["word", "n"])

    uses: Counter = Counter()
    for batch in batches:
        for part in blocks(batch.column("text")):
            text = "\n".join(part.to_pylist())
            uses.update(WORD.findall(text.encode().lower().decode()))  # bytes have only A to Z in lower case
            if len(uses) >= HELD:
                yield counted()
                uses = Counter()
    yield counted()


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: the words of all texts and how often they are used."""
    return (documents.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_USES))


def _blocks_of(words: DataFrame) -> DataFrame:
    """Each word once for every half that a word of its own length or one letter longer or shorter could share with it."""
    length = F.length("word")
    meetings = []
    for shorter in (length, length - 1):  # the length of the pair's shorter word
        head = F.floor(shorter / 2).cast("int")
        for side, half in enumerate((F.left("word", head), F.right("word", shorter - head))):
            meetings.append(F.struct(F.xxhash64(F.lit(side), shorter, half).alias("half"), F.lit(side == 1).alias("ending"),
                                     shorter.alias("shorter")))
    placed = words.select("word", "n", F.explode(F.array(*meetings)).alias("_")).select("word", "n", "_.*").where(
        F.col("shorter") >= LEAST_LENGTH)
    crowded = placed.groupBy("half").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("tiles")).where("tiles > 1")
    several = F.col("tiles").isNotNull()
    tile = F.pmod(F.xxhash64("word"), F.coalesce("tiles", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    buckets = max(1, 4 * words.count() // BLOCK)
    return (placed.join(crowded, "half", "left").withColumn("tile", tile).withColumn("other", other)
            .select("word", "n", "half", "ending", "shorter", "tile",
                    F.when(several, F.col("half")).otherwise(F.pmod("half", F.lit(buckets))).alias("block"),
                    F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: how often it has letters of each class."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32) % CLASSES
    row = np.repeat(np.arange(len(words)), [len(word) for word in words])
    return np.bincount(row * CLASSES + letters, minlength=len(words) * CLASSES).reshape(-1, CLASSES).astype(float)


def one_edit(short: str, long: str) -> bool:
    """Whether two different words of equal length, or the second one letter longer, differ by one edit."""
    at = 0
    while at < len(short) and short[at] == long[at]:
        at += 1
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def _near(key: tuple, rows: pa.Table) -> pa.Table:
    """How many near words each word of a block has there, and the most used of them."""
    words, uses = rows["word"].to_pylist(), rows["n"].to_pylist()
    half, tile, shorter = (rows[name].to_numpy() for name in ("half", "tile", "shorter"))
    ending = rows["ending"].to_numpy()
    size = np.array([len(word) for word in words])
    counts = letter_counts(words)
    norms, across = (counts ** 2).sum(axis=1), key[1] != key[2]
    near: Counter = Counter()
    best: dict[int, tuple[int, str]] = {}
    short = np.flatnonzero(size == shorter)
    for begin in range(0, len(short), SLICE):
        some = short[begin:begin + SLICE]
        a, b = np.nonzero(norms[some, None] + norms - 2 * counts[some] @ counts.T <= 2)
        a = some[a]
        fits = (half[a] == half[b]) & ((tile[a] != tile[b]) == across) & ((size[b] > size[a]) | (a < b))
        for i, j in zip(a[fits].tolist(), b[fits].tolist()):
            x, y = words[i], words[j]
            head = len(x) // 2
            if ending[i] and x[:head] == y[:head] or not one_edit(x, y):  # pairs that share both halves count at the first
                continue
            for one, other in ((i, j), (j, i)):
                near[one] += 1
                found = (-uses[other], words[other])
                best[one] = min(best.get(one, found), found)
    return pa.table({"word": pa.array([words[i] for i in near], pa.string()), "n_near": pa.array(near.values(), pa.int64()),
                     "less": pa.array([best[i][0] for i in near], pa.int64()),
                     "form": pa.array([best[i][1] for i in near], pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` for words with others one edit away: how many, and the most used one with its uses.

    Of equally used ones the first in code-point order counts.
    """
    found = _blocks_of(words).groupBy("block", "low", "high").applyInArrow(_near, "word string, n_near long, less long, form string")
    best = F.min(F.struct("less", "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_")).select(
        "word", "n_near", F.col("_.form").alias("form"), (-F.col("_.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word's form lead. Every round doubles the steps taken at once."""
    roots = keep(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = keep(roots.join(ahead, "root", "left").select("word", F.coalesce("last", "root").alias("root")), "spelling-roots")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most used word one edit away if it is used ``STRONGER`` times as often, else null. ``root`` is the
    word that the forms lead to in the end; a word without a form is its own root.
    """
    words = keep(count_words(documents), "words")
    near = keep(words.join(near_words(words), "word", "left"), "near-words")
    strong = F.col("form_n") >= STRONGER * F.col("n")
    near = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("form")).alias("form"),
                       F.when(strong, F.col("form_n")).alias("form_n"))
    return near.join(_roots(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
