"""Scores of captures read as a stream, each against the store's row before it.

The row before a capture is stored, or came by stream. Spark's state holds one row per store: the newest capture of
earlier batches. Each batch looks up what else can come before its captures, in the stored history and in the batch
itself, reading only the history around its own time span.

A capture that comes in a later batch than a newer one of its store is compared with the store's newest row of all, as
the dashboard shows it by then, and doesn't replace the state. Captures of one batch count as in order. Written
scores tell which captures are done, so one that lands again, or a batch that is repeated after a crash, adds no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from storepulse.operators import captures as cap
from storepulse.operators import scoring
from storepulse.operators.ingest import new_rows, previous_of_batch
from storepulse.operators.latest import latest_snapshot
from storepulse.sources.history import read_or_empty

KEYS = ["store_id", "collected_at"]
METRICS = list(scoring.METRIC_NAMES)
HELD = ["collected_at", *METRICS]
HELD_TYPES = ", ".join(["collected_at timestamp", *[f"{m} double" for m in METRICS]])
ROWS = f"store_id long, capture struct<{HELD_TYPES}, goal_met boolean>, arrived struct<{HELD_TYPES}>"
SCORES = "store_id long, collected_at timestamp, score double, level string, alerts array<string>"


def _with_arrived(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Each capture of a store beside the newest one of earlier batches."""
    held = state.get if state.exists else None
    arrived = dict(zip(HELD, held)) if held else None
    newest = held
    for rows in batches:
        last = max((c for c in rows["capture"] if c["collected_at"]), key=lambda c: c["collected_at"])
        if newest is None or last["collected_at"] > newest[0]:
            newest = tuple(last[column] for column in HELD)
        rows["arrived"] = [arrived] * len(rows)
        yield rows
    state.update(newest)


def with_arrived(captures: DataFrame, stores: DataFrame) -> DataFrame:
    """Good captures of known stores, each with the store's newest capture of earlier batches in ``arrived_*`` columns.

    Python gets each capture as one struct: most stores have one capture in a batch, and every column of such a small
    group is converted on its own.
    """
    good = captures.where(~cap.is_failed())
    resolved = cap.backfill_totals(good.join(cap.store_by_name(stores), "store_name"))
    metrics = [F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in METRICS]
    rows = resolved.select("store_id", F.struct("collected_at", *metrics, cap.goal_met_at_ingest().alias("goal_met")).alias("capture"))
    paired = rows.groupBy("store_id").applyInPandasWithState(
        _with_arrived, ROWS, HELD_TYPES, "append", GroupStateTimeout.NoTimeout)
    return paired.select("store_id", "capture.*", *[F.col(f"arrived.{column}").alias(f"arrived_{column}") for column in HELD])


def score_batch(rows: DataFrame, stored: DataFrame, scored: DataFrame) -> DataFrame:
    """Scores of a batch's captures that are neither stored nor ``scored`` yet."""
    done = stored.select(*KEYS).unionByName(scored.select(*KEYS))
    fresh = previous_of_batch(new_rows(rows.dropDuplicates(KEYS), done), stored)
    is_late = F.coalesce(F.col("arrived_collected_at") > F.col("collected_at"), F.lit(False))
    pack = lambda prefix="": F.struct(*[F.col(f"{prefix}{m}").cast("double" if m in METRICS else "timestamp").alias(m)
                                        for m in HELD])
    late = rows.where(is_late).select("store_id").distinct()
    newest = latest_snapshot(stored.join(late, "store_id", "left_semi"), F.lit("9999-12-31").cast("timestamp")).select(
        "store_id", pack().alias("newest"))
    known = F.when(is_late, F.col("newest")).otherwise(F.when(F.col("prev").isNotNull(), pack("prev.")))
    from_history = F.coalesce(known["collected_at"] >= F.col("arrived_collected_at"), F.col("arrived_collected_at").isNull())
    paired = fresh.join(newest, "store_id", "left").withColumn("prev", F.when(from_history, known).otherwise(pack("arrived_")))
    scored_rows = scoring.apply_goal_override(scoring.score_against_previous(paired, "prev"), "goal_met")
    return scored_rows.select(*KEYS, "score", "level", "alerts")


def start_scoring(captures: DataFrame, stores: DataFrame, stored: DataFrame, scores: str, checkpoint: str) -> StreamingQuery:
    """Score the stream ``captures`` into the Parquet folder ``scores`` until all that has landed is done."""

    def write(rows: DataFrame, batch_id: int) -> None:
        rows = rows.checkpoint(eager=True)  # the stateful step runs once for all that follows
        score_batch(rows, stored, read_scores(rows, scores)).write.mode("append").parquet(scores)

    return (with_arrived(captures, stores).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_scores(near: DataFrame, scores: str) -> DataFrame:
    """The scores written so far, with the session of ``near``; none before the first batch."""
    return read_or_empty(near.sparkSession, SCORES, scores)
