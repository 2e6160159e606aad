"""Toxic texts, learned from confirmed examples and unlabelled text.

Only some toxic texts are confirmed; the rest of the corpus is unlabelled, not harmless. The risk of a
classifier is therefore estimated from both: the loss of the confirmed texts weighs as much as the
class prior says, and what toxic texts add to the loss of the unlabelled ones is taken off again. That
difference estimates a loss and can't be below zero; where a batch makes it negative, the step goes
the other way (non-negative positive-unlabelled learning).

The classifier is linear over the words of a text and their first letters, which inflected forms
share; each counts once. Only those whose share of texts differs clearly between confirmed and unlabelled texts take part, so long harmless texts stay harmless.

A null or empty text is scored like any other: it has no words. Without confirmed texts every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from storepulse.llm.byte_text import PUNCTUATION, blocks, word_hashes
from storepulse.llm.languages import held_out

HASH_BITS = 20
STEM_BYTES = 5
CONFIRMED_TEXTS = 3_000     # about as many confirmed and unlabelled texts, chosen by hash, train the classifier
UNLABELLED_TEXTS = 12_000
CLEAR_DIFFERENCE = 5.0      # in standard deviations of the difference between two shares
LIFT = 2.5                  # and so many times as common among confirmed texts
SUPPORT = 5                 # and in so many different ones of them; copies of a text count once
STEPS, BATCH, RATE = 1_500, 1_024, 0.03


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and word beginnings of each text, as numbers, and the text of each."""
    hashes, before = word_hashes(texts, fold=True, separator=PUNCTUATION)
    stems, _ = word_hashes(texts, fold=True, separator=PUNCTUATION, beginning=STEM_BYTES)
    text = np.tile(np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(before)), 2)
    hashes = np.concatenate([hashes, ~stems])
    pairs = np.unique(text << HASH_BITS | (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    return pairs & ((1 << HASH_BITS) - 1), pairs >> HASH_BITS


def word_numbers(texts: pa.Array) -> pa.Array:
    """Arrow function: the distinct words of each text as numbers below 2^HASH_BITS."""
    words, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    for part in blocks(texts):
        found, text = _words(part)
        words.append(found)
        counts.append(np.bincount(text, minlength=len(part)))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                    pa.array(np.concatenate(words), pa.int32()))


def _sample(texts: DataFrame, ids: DataFrame, size: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of about ``limit`` of the texts with the ``size`` ids, and where each text begins among them."""
    part = F.abs(F.xxhash64("doc_id") % 1_000_000) / 1_000_000
    chosen = texts.join(F.broadcast(ids.where(part < limit / max(1, size)).select("doc_id").distinct()), "doc_id")
    words = F.arrow_udf(word_numbers, ArrayType(IntegerType()))("text")
    lists = chosen.select("doc_id", words.alias("words")).orderBy("doc_id").toArrow()["words"].combine_chunks()
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)


def _different(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """How many texts have each word, and how many texts there are, where texts of the same words count once."""
    texts = {words[a:b].tobytes(): (a, b) for a, b in zip(starts[:-1], starts[1:])}
    found = np.concatenate([np.zeros(0, dtype=np.int64), *(words[a:b] for a, b in texts.values())])
    return np.bincount(found, minlength=1 << HASH_BITS), max(1, len(texts))


def fit(confirmed: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray], prior: float,
        seed: int = 5) -> tuple[np.ndarray, np.ndarray, float]:
    """Words that take part, their weights, and the constant term."""
    counts, n = zip(*(_different(*texts) for texts in (confirmed, unlabelled)))
    shares = [count / size for count, size in zip(counts, n)]
    both = (shares[0] * n[0] + shares[1] * n[1]) / sum(n)
    spread = np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / n[0] + 1 / n[1]))
    kept = np.flatnonzero((shares[0] - shares[1] > CLEAR_DIFFERENCE * spread) & (shares[0] > LIFT * shares[1])
                          & (counts[0] >= SUPPORT))

    def table(words, starts):
        """Which kept words each text has, as a dense matrix, with a constant 1 in the last column."""
        out = np.zeros((len(starts) - 1, len(kept) + 1), dtype=np.float32)
        out[:, -1] = 1
        at = np.searchsorted(kept, words)
        hit = np.flatnonzero(kept[np.minimum(at, len(kept) - 1)] == words) if len(kept) else []
        out[np.searchsorted(starts, hit, side="right") - 1, at[hit]] = 1
        return out

    toxic, mixed = table(*confirmed), table(*unlabelled)
    rng, weights = np.random.default_rng(seed), np.zeros(len(kept) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, STEPS + 1):
        p = toxic[rng.integers(0, len(toxic), BATCH)]
        u = mixed[rng.integers(0, len(mixed), BATCH)]
        at_p, at_u = sigmoid(p @ weights), sigmoid(u @ weights)
        # The loss is -log of the probability given to the right class.
        as_toxic = -prior * p.T @ (1 - at_p) / BATCH
        as_clean = u.T @ at_u / BATCH - prior * p.T @ at_p / BATCH
        clean_risk = np.mean(-np.log(1 - at_u + 1e-12)) - prior * np.mean(-np.log(1 - at_p + 1e-12))
        slope = (as_toxic + as_clean if clean_risk >= 0 else -as_clean) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights[:-1] = np.maximum(weights[:-1], 0)  # every kept word speaks for the toxic class
    return kept, weights[:-1], float(weights[-1]) - _best_cut(toxic @ weights, mixed @ weights, prior)


def _best_cut(toxic: np.ndarray, mixed: np.ndarray, prior: float) -> float:
    """The sum from which on a text should count as toxic: where the estimated share of errors is lowest."""
    toxic, mixed = np.sort(toxic), np.sort(mixed)
    cuts = np.unique(np.concatenate([toxic, mixed]))
    missed = np.searchsorted(toxic, cuts) / len(toxic)
    taken = 1 - np.searchsorted(mixed, cuts) / len(mixed)
    best = int(np.argmin(2 * prior * missed + taken))
    return float(cuts[max(best - 1, 0):best + 1].mean())


def scorer(kept: np.ndarray, weights: np.ndarray, constant: float):
    """A function from a text column to the probability that the text is toxic."""

    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << HASH_BITS)
        table[kept] = weights
        sums = [np.zeros(0)]
        for part in blocks(texts):
            words, text = _words(part)
            sums.append(np.bincount(text, weights=table[words], minlength=len(part)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + constant, -30, 30))))

    return F.arrow_udf(score, "double")


def learn(texts: DataFrame, labels: DataFrame):
    """A scorer from ``texts`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    The class prior is the toxic share of the labelled texts.
    """
    marks = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = texts.select("doc_id").join(marks, "doc_id", "left")
    total, known, toxic = marked.agg(F.count(F.lit(1)), F.count("toxic"), F.count_if(F.col("toxic") == 1)).first()
    if not toxic:
        return lambda text: F.lit(0.0)
    is_toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    confirmed = _sample(texts, marked.where(is_toxic), toxic, CONFIRMED_TEXTS)
    unlabelled = _sample(texts, marked.where(~is_toxic), total - toxic, UNLABELLED_TEXTS)
    prior = toxic / known
    return scorer(*fit(confirmed, unlabelled, min(max(prior, 0.01), 0.99)))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its score; a fifth of the documents takes no part in learning."""
    documents = documents.where(F.col("doc_id").isNotNull())
    kept_out = held_out(F.col("doc_id"), 5, 0)
    score = learn(documents.where(~kept_out).select("doc_id", "text"), labels.where(~kept_out))
    return (documents.select("doc_id", kept_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
