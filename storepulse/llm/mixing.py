"""A mix of sources with target weights, drawn by balanced sampling.

Each source is to supply a target number of words. With ``target / size`` as the mean number of times a
document is taken, every document is taken that many times rounded down, and once more with the rest as
its probability. The cube method draws these: it moves the probabilities of three documents at a time
along the one direction that changes neither the expected number of documents nor that of words, until
one of them is 0 or 1. The last dozen documents of a source, short and long ones, are rounded in the way
that comes closest to the target.

Documents are drawn in groups, whose undecided rest is drawn once more per source. Groups grow with the
root of a source's documents, and so does that rest: one source may hold most of the corpus. Choices follow from ids and sizes alone: reruns agree. A null text
has no words; a null source is a source of its own. Without any words every target is 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.repeated_rows import one_row_each
from storepulse.llm.stage_tables import keep

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5          # words of the mix, as a share of all words
MOST_REPEATS = 2.0   # mean number of times that a source's documents may be taken
GROUP = 2_000        # documents that are drawn together, at least
RESERVE = 10         # documents of a group that wait for the landing

DRAWN = "source string, doc_id long, size long, chance double"


def word_count(text: Column) -> Column:
    """Number of words, separated by space and U+0009 to U+000D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``: one row per source.

    Sources take the weights in turn, by code point with null last. What a source gets beyond
    ``MOST_REPEATS`` times its size goes to the others by weight. Sources reach that bound in the order of
    size over weight, so one pass in that order finds where the sharing stops: at the highest level that
    doesn't fill its own source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    full = F.col("source_size") * MOST_REPEATS
    before = Window.orderBy(full / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.when(left / weight_left * F.col("weight") < full, left / weight_left)
    return (sizes.withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.coalesce(F.least(full, F.col("level") * F.col("weight")), full).alias("target")))


def _noise(number: int, salt: int) -> float:
    """A fixed random number from 0 to 1 for a document."""
    mixed = ((number ^ salt) * 0x9E3779B97F4A7C15 + salt) & 0xFFFFFFFFFFFFFFFF
    mixed = (mixed ^ mixed >> 29) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
    return (mixed ^ mixed >> 32) / 2.0 ** 64


def draw(ids: list[int], sizes: list[int], chances: list[float], land: bool) -> list[float]:
    """The chances after the cube method's flight: 0 or 1 for all but two and the last ``RESERVE``.

    ``land`` also decides those: of all ways to round them it takes the one whose words come closest to the
    expected ones, a document too many or too few counting like a hundredth of their words.
    """
    chances, moving = list(chances), []
    for i in range(len(ids)):
        if i >= len(ids) - RESERVE and 1e-9 < chances[i] < 1 - 1e-9:
            continue
        if not 1e-9 < chances[i] < 1 - 1e-9:
            chances[i] = round(chances[i])
            continue
        moving.append(i)
        while len(moving) == 3:
            a, b, c = (sizes[k] for k in moving)
            # Neither the sum of the changes nor that of changes times sizes moves.
            way = (b - c, c - a, a - b) if (a, b) != (b, c) else (1, -1, 0)
            ahead = min(((1 - chances[k]) / w if w > 0 else chances[k] / -w) for k, w in zip(moving, way) if w)
            back = min((chances[k] / w if w > 0 else (1 - chances[k]) / -w) for k, w in zip(moving, way) if w)
            step = ahead if _noise(ids[moving[0]], ids[i]) * (ahead + back) < back else -back
            for k, w in zip(moving, way):
                chances[k] += step * w
            stay = [k for k in moving if 1e-9 < chances[k] < 1 - 1e-9]
            if len(stay) == 3:  # rounding left the one that was meant to arrive just short of it
                stay.remove(min(stay, key=lambda k: min(chances[k], 1 - chances[k])))
            for k in moving:
                if k not in stay:
                    chances[k] = float(round(chances[k]))
            moving = stay
    if land:
        last = [k for k in range(len(ids)) if 0 < chances[k] < 1]
        ways = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        chance, size = np.array([chances[k] for k in last]), np.array([float(sizes[k]) for k in last])
        away = np.abs(ways @ size - chance @ size) + np.abs(ways.sum(axis=1) - chance.sum()) * size.sum() / 100
        for k, rounded in zip(last, ways[away.argmin()]):
            chances[k] = float(rounded)
    return chances


def _drawn(land: bool):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows)
        order = np.lexsort((table["doc_id"].to_numpy(), -table["size"].to_numpy()))
        last = np.unique(np.linspace(0, len(order) - 1, RESERVE).astype(int))  # documents of all sizes can make up any rest
        order = np.concatenate([np.delete(order, last), order[last]])
        table = table.take(pa.array(order)).select(["source", "doc_id", "size", "chance"])
        chances = draw(*(table[name].to_pylist() for name in ("doc_id", "size", "chance")), land)
        yield from table.set_column(3, "chance", pa.array(chances, pa.float64())).to_batches()
    return run


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``doc_id, source, size, source_size, target, times``: how often the mix takes each document."""
    sized = keep(documents.where(F.col("doc_id").isNotNull()).select("doc_id", "source", word_count(F.col("text")).alias("size")),
                 "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = keep(source_targets(sources.select("source", "source_size"), weights, share)
                   .join(sources.select(F.col("source").alias("_source"), "n"), F.col("source").eqNullSafe(F.col("_source")))
                   .drop("_source"), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    named = sources.withColumnRenamed("source", "_source")
    size = F.greatest(F.lit(GROUP), F.sqrt(F.col("n") * RESERVE))
    rated = (sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("rate", rate)
             .withColumn("group", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / size))))
    flown = keep(rated.select("source", "doc_id", "size", (F.col("rate") - F.floor("rate")).alias("chance"), "group")
                 .groupBy("source", "group").applyInArrow(_drawn(False), DRAWN), "first-draw")
    settled = F.col("chance").isin(0.0, 1.0)
    landed = flown.where(~settled).groupBy("source").applyInArrow(_drawn(True), DRAWN)
    return (flown.where(settled).union(landed).join(named, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", (F.floor(rate) + F.col("chance")).cast("int").alias("times")))


def take(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The documents of the mix, each as often as it is taken; rows of the same id count as one document."""
    documents = one_row_each(documents)
    times = mix(documents, weights, share).where("times > 0").select("doc_id", "times")
    rows = documents.select("doc_id", F.struct(*documents.columns).alias("document"))  # their columns may have any names
    return rows.join(times, "doc_id").select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def mix_report(documents: DataFrame) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words that the mix takes."""
    return mix(documents).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"),
                                 "times", "source")
