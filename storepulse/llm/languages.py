"""Languages of texts, as a mixture estimated from n-gram likelihoods.

Every word is taken to be written in one language, with a likelihood from that language's counts of
three-byte sequences. Expectation-maximisation estimates which share of a text's words each language
has. Languages are added to a text's set as long as the gain in log-likelihood outweighs a penalty
that grows with the logarithm of the text's length.

A null text, and one without a letter, is undetermined (``und``, score 0), and so is every text when
there is nothing to learn from. Ties go to the language that comes first in the alphabet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.byte_text import SEPARATOR, blocks, text_bytes, word_bounds

UNDETERMINED = "und"
GRAM_BITS = 16
TRAINING_DOCUMENTS = 2_000  # about as many per language, chosen by hash, give the n-gram counts
PENALTY = 3.0               # per further language, times the logarithm of the number of words
ROUNDS = 12
RESULT = "lang_pred string, score double, languages array<string>, shares array<double>"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[SEPARATOR] = 0x20
_LOWER[ord("A"):ord("Z") + 1] += 32


def word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each byte the number of the three-byte sequence around it; the words' bounds and the texts' first words."""
    data, offsets = text_bytes(texts)
    starts, ends, before = word_bounds(data, offsets)
    codes = np.full(len(data) + 2, 0x20, dtype=np.uint32)
    codes[1:-1] = _LOWER[data]
    grams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)
    return grams, starts, ends, before


def learn(examples: DataFrame, limit: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages in ``examples`` (``text, lang``) and the log-probability of every n-gram in each.

    The counts are summed in Spark; the driver gets at most 65,536 of them per language.
    """
    examples = examples.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    sizes = examples.groupBy("lang").count()
    part = F.abs(F.xxhash64("text") % 1_000_000) / 1_000_000
    chosen = examples.join(F.broadcast(sizes), "lang").where(part < limit / F.col("count"))

    def grams(batches):
        for batch in batches:
            for name in batch.column("lang").unique().to_pylist():
                total = np.zeros(1 << GRAM_BITS, dtype=np.int64)
                for texts in blocks(batch.column("text").filter(pc.equal(batch.column("lang"), name))):
                    found, starts, ends, _ = word_grams(texts)
                    inside = np.zeros(len(found) + 1, dtype=np.int8)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, ends, -1)
                    total += np.bincount(found[np.cumsum(inside[:-1]) > 0], minlength=len(total))
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                    ["lang", "gram", "n"])

    counts = (chosen.select("lang", "text").mapInArrow(grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(names), 1 << GRAM_BITS), 0.5)
    if names:
        row = np.searchsorted(np.array(names, dtype=object), np.array(counts["lang"].to_pylist(), dtype=object))
        table[row, counts["gram"].to_numpy()] += counts["n"].to_numpy()
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(likely: np.ndarray, first: np.ndarray, words: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Shares of the ``allowed`` languages (texts x languages) that the words of each text give."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        weights = likely * np.repeat(shares, words, axis=0)
        weights /= weights.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(weights, first, axis=0) / words[:, None]
    return shares


def mixtures(scores: np.ndarray, words: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Language shares of each text from ``scores``, the log-likelihood of each word in each language.

    ``words`` has the number of words of each text, none of which may be 0.
    """
    first = np.cumsum(words) - words
    best = scores.max(axis=1, keepdims=True)
    likely = np.maximum(np.exp(scores - best), 1e-30)  # relative to the best language, which cancels out below
    alone = np.add.reduceat(scores - best, first, axis=0)
    chosen = np.eye(scores.shape[1])[alone.argmax(axis=1)]
    shares, gained = chosen.copy(), alone.max(axis=1)
    cost = penalty * np.log(words + 1.0)
    # No set of languages reaches more than the best language of every word, which is 0 here.
    open_texts = np.flatnonzero(-gained > cost)
    if not len(open_texts) or scores.shape[1] == 1:
        return shares

    def part(texts):
        rows = np.repeat(first[texts] - (np.cumsum(words[texts]) - words[texts]), words[texts]) + np.arange(words[texts].sum())
        return likely[rows], np.cumsum(words[texts]) - words[texts], words[texts]

    order = np.argsort(-_mixture(*part(open_texts), np.ones((len(open_texts), scores.shape[1]))), axis=1, kind="stable")
    for size in range(2, scores.shape[1] + 1):
        rows, starts, counts = part(open_texts)
        allowed = np.zeros((len(open_texts), scores.shape[1]))
        np.put_along_axis(allowed, order[:, :size], 1.0, axis=1)
        found = _mixture(rows, starts, counts, allowed)
        reached = np.add.reduceat(np.log((rows * np.repeat(found, counts, axis=0)).sum(axis=1)), starts)
        better = reached - gained[open_texts] > cost[open_texts]
        shares[open_texts[better]], gained[open_texts[better]] = found[better], reached[better]
        open_texts, order = open_texts[better], order[better]
        if not len(open_texts):
            break
    return shares


def predictor(names: list[str], table: np.ndarray):
    """A function from a text column to a struct of ``RESULT``."""

    def predict(texts: pa.Array) -> pa.Array:
        shares = [np.zeros((0, len(names)))]
        for part in blocks(texts):
            grams, starts, ends, before = word_grams(part)
            words = np.diff(before)
            out = np.zeros((len(part), len(names)))
            if len(starts) and names:
                edges = np.stack([starts, ends], axis=1).ravel()
                scores = np.stack([np.add.reduceat(np.append(row[grams], np.float32(0)), edges)[::2] for row in table], axis=1)
                out[words > 0] = mixtures(scores, words[words > 0])
            shares.append(out)
        shares = np.concatenate(shares)
        known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        known = known & (shares.sum(axis=1) > 0)
        if not names:
            best, score = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        else:
            best = np.where(known, np.array(names, dtype=object)[shares.argmax(axis=1)], UNDETERMINED)
            score = np.where(known, np.minimum(shares.max(axis=1), 1.0), 0.0)
        text, language = np.nonzero((shares > 0.005) & known[:, None])
        offsets = pa.array(np.searchsorted(text, np.arange(len(shares) + 1)), pa.int32())
        return pa.StructArray.from_arrays([
            pa.array(best, pa.string()), pa.array(score),
            pa.ListArray.from_arrays(offsets, pa.array([names[i] for i in language], pa.string())),
            pa.ListArray.from_arrays(offsets, pa.array(shares[text, language], pa.float64()))],
            ["lang_pred", "score", "languages", "shares"])

    return F.arrow_udf(predict, RESULT)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: its key's CRC-32 falls into that fold."""
    return F.crc32(key.cast("string")) % folds == fold


def identify(documents: DataFrame) -> DataFrame:
    """Each row as ``document`` beside its ``language``, both structs; learned from the labels outside the held-out third."""
    documents = documents.where(F.col("doc_id").isNotNull())
    model = learn(documents.where(~held_out(F.col("doc_id"), 3, 1)))
    return documents.select(F.struct(*documents.columns).alias("document"), predictor(*model)("text").alias("language"))


def language_report(documents: DataFrame) -> DataFrame:
    """One row per document: the predicted language, its share of the words, and all languages found."""
    return identify(documents).select("document.doc_id", held_out(F.col("document.doc_id"), 3, 1).alias("held_out"), "language.*")
