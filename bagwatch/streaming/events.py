"""Streaming jobs over change notifications.

Lateness is bounded by an event-time watermark (8 hours by default):
state for older events is dropped and rows older than the watermark may be
discarded, which keeps every state store bounded however long the stream
runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bagwatch import schemas
from bagwatch.functions.events import object_bucket, object_name
from bagwatch.functions.paths import bag_of
from bagwatch.operators.notifications import decode_notifications, drop_manifest_events
from bagwatch.streaming import sinks

LATENESS = "8 hours"


def deduplicate(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each event once; redelivered copies are identical, event time included."""
    return events.withWatermark("event_time", lateness).dropDuplicates(["event_id", "event_time"])


def start_event_dedup(events: DataFrame, output: str, checkpoint: str, lateness: str = LATENESS, **trigger) -> StreamingQuery:
    """Write each notification once to a Parquet table; the file sink commits exactly once."""
    return (
        deduplicate(events.select(*schemas.NOTIFICATION_COLUMNS), lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def hourly_counts(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    decoded = decode_notifications(deduplicate(events, lateness))
    return decoded.groupBy("bucket", F.window("event_time", "1 hour").alias("w")).agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("resource_name").startswith("projects/_/buckets/")).alias("n_object_events"),
        F.count_if(F.col("is_manual")).alias("n_manual"),
    ).select(
        "bucket",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("n_events").cast("long"),
        F.col("n_object_events").cast("long"),
        F.col("n_manual").cast("long"),
    )


RATE_COLUMNS = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("n_object_events", T.LongType()),
        T.StructField("n_manual", T.LongType()),
    ]
)


def start_event_rate_windows(events: DataFrame, log: str, checkpoint: str, lateness: str = LATENESS, **trigger) -> StreamingQuery:
    """Hourly per-bucket counts, updated as late events arrive.

    Windows stay open for ``lateness``; each micro-batch writes the windows
    it changed to an upsert log (see ``read_event_rate_windows``).
    """
    return (
        hourly_counts(events, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: sinks.write_batch(batch, batch_id, log))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_event_rate_windows(spark: SparkSession, log: str) -> DataFrame:
    return sinks.latest_per_key(sinks.read_batches(spark, log, RATE_COLUMNS), ["bucket", "window_start"])


# --------------------------------------------------------------------------
# Bursts: per-bag sessions of payload change events
# --------------------------------------------------------------------------

GAP_MICROS = 5 * 60 * 1_000_000

SESSION_OUTPUT = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("bag", T.StringType()),
        T.StructField("start_us", T.LongType()),
        T.StructField("last_us", T.LongType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("live", T.BooleanType()),
    ]
)

SESSION_STATE = T.StructType(
    [
        T.StructField("starts", T.ArrayType(T.LongType())),
        T.StructField("lasts", T.ArrayType(T.LongType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ]
)


def merge_sessions(starts: np.ndarray, lasts: np.ndarray, counts: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge intervals ``[start, last]`` whose gap is at most ``gap``; counts add up."""
    order = np.argsort(starts, kind="stable")
    starts, lasts, counts = starts[order], lasts[order], counts[order]
    out_s, out_l, out_c = [], [], []
    for s, l, c in zip(starts.tolist(), lasts.tolist(), counts.tolist()):
        if out_s and s - out_l[-1] <= gap:
            out_l[-1] = max(out_l[-1], l)
            out_c[-1] += c
        else:
            out_s.append(s)
            out_l.append(l)
            out_c.append(c)
    return np.array(out_s, dtype=np.int64), np.array(out_l, dtype=np.int64), np.array(out_c, dtype=np.int64)


def _sessionize(gap: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bucket, bag = key
        if state.exists:
            starts, lasts, counts = (np.array(v, dtype=np.int64) for v in state.get)
        else:
            starts = lasts = counts = np.array([], dtype=np.int64)
        previous = set(starts.tolist())
        watermark_us = state.getCurrentWatermarkMs() * 1000
        if not state.hasTimedOut:
            times = [b["event_us"].to_numpy(dtype=np.int64) for b in batches]
            new = np.concatenate(times) if times else np.array([], dtype=np.int64)
            new = new[new >= watermark_us]
            ones = np.ones(len(new), dtype=np.int64)
            starts, lasts, counts = merge_sessions(
                np.concatenate([starts, new]), np.concatenate([lasts, new]), np.concatenate([counts, ones]), gap
            )
        rows = [(bucket, bag, s, l, c, True) for s, l, c in zip(starts.tolist(), lasts.tolist(), counts.tolist())]
        rows += [(bucket, bag, s, None, None, False) for s in previous - set(starts.tolist())]
        open_ = lasts + gap >= watermark_us
        if open_.any():
            state.update((starts[open_].tolist(), lasts[open_].tolist(), counts[open_].tolist()))
            state.setTimeoutTimestamp(int(lasts[open_].max() + gap) // 1000 + 1)
        else:
            state.remove()
        if rows:
            yield pd.DataFrame(rows, columns=[f.name for f in SESSION_OUTPUT.fields])

    return update


def payload_events(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Deduplicated payload change events with their bag, manifest writes dropped."""
    kept = drop_manifest_events(decode_notifications(deduplicate(events, lateness)))
    name = object_name(F.col("resource_name"))
    return kept.select(
        object_bucket(F.col("resource_name")).alias("bucket"),
        bag_of(name).alias("bag"),
        "event_time",
        F.unix_micros("event_time").alias("event_us"),
    ).where(F.col("bucket").isNotNull() & F.col("bag").isNotNull())


def start_event_bursts(
    events: DataFrame, log: str, checkpoint: str, gap_minutes: int = 5, lateness: str = LATENESS, **trigger
) -> StreamingQuery:
    """Sessions of each bag's payload events: events at most ``gap_minutes`` apart.

    Spark's session windows support only append mode, which would hold the
    last sessions back until later events arrive; this stateful function
    emits every changed session in update mode instead, plus a tombstone
    for a session absorbed into another, and keeps in its state only the
    sessions the watermark can still reach.
    """
    gap = gap_minutes * 60 * 1_000_000
    sessions = payload_events(events, lateness).groupBy("bucket", "bag").applyInPandasWithState(
        _sessionize(gap), SESSION_OUTPUT, SESSION_STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    return (
        sessions.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: sinks.write_batch(batch, batch_id, log))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_event_bursts(spark: SparkSession, log: str, gap_minutes: int = 5) -> DataFrame:
    latest = sinks.latest_per_key(sinks.read_batches(spark, log, SESSION_OUTPUT), ["bucket", "bag", "start_us"])
    return latest.where(F.col("live")).select(
        "bucket",
        "bag",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + gap_minutes * 60 * 1_000_000).alias("session_end"),
        F.col("n_events").cast("long"),
    )
