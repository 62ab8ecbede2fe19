"""Accepted changes: validated, typed and de-duplicated change records.

A change is identified by its event id. The log may deliver one event several
times (redelivery) and may hold exact repeated rows; both collapse to one change
here, taking the copy at the greatest (partition, offset) and remembering the
earliest arrival among the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.mapping import PLAYERS, TableMapping
from tidemark.operators.decode import project_record, validated_messages

# Change order: cluster time (seconds, ordinal), then event id as a byte string.
ORDER_FIELDS = ("cluster_t", "cluster_i", "event_id")


def change_order(prefix: str = "") -> Column:
    """A change's place among its key's changes; differing copies of one event count by log position."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in (*ORDER_FIELDS, "partition", "offset")])


def record_columns(mapping: TableMapping = PLAYERS) -> list[str]:
    return (["event_id", mapping.key_column] + mapping.columns
            + ["cdc_operation", "cdc_timestamp", "cluster_t", "cluster_i",
               "has_cluster_time", "from_event_id"])


def accepted_messages(log: DataFrame, mapping: TableMapping = PLAYERS) -> DataFrame:
    """Every accepted message of the mapping's topic as a typed record, one per log row."""
    validated = validated_messages(log, mapping).where(F.col("reject_reason").isNull())
    return project_record(validated, mapping)


def accepted_changes(log: DataFrame, mapping: TableMapping = PLAYERS) -> DataFrame:
    """One typed record per distinct event id of the topic's accepted messages."""
    return dedupe_events(accepted_messages(log, mapping), mapping)


def typed_messages(log: DataFrame, mapping: TableMapping = PLAYERS) -> DataFrame:
    """Every message of the mapping's topic, validated and typed, as narrow rows.

    For jobs that write the messages once and read them in several steps. Only rejected
    messages keep their stored bytes, for the quarantine.
    """
    stored = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    return project_record(validated_messages(log, mapping), mapping).select(
        "topic", "partition", "offset", "timestamp", stored, "reject_reason", *record_columns(mapping))


def dedupe_events(msgs: DataFrame, mapping: TableMapping = PLAYERS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed record per distinct event id of the accepted messages.

    Adds ``arrived_at`` (earliest log timestamp among the copies), ``arrival``
    (struct of timestamp, partition, offset of the earliest copy) and the chosen
    copy's ``partition``/``offset``. The aggregation is partial before the
    shuffle, so repeated deliveries shrink map-side. Columns named in ``keep`` are
    carried along from the chosen copy.
    """
    rec = record_columns(mapping)
    copy = F.struct(*[F.col(c) for c in rec if c != "event_id"], "partition", "offset", *keep)
    grouped = msgs.groupBy("event_id").agg(
        F.max_by(copy, F.struct("partition", "offset")).alias("c"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("arrival"),
    )
    return grouped.select("event_id", "c.*", "arrival",
                          F.col("arrival.timestamp").alias("arrived_at"))


def compact(changes: DataFrame, mapping: TableMapping = PLAYERS,
            order: Column | None = None) -> DataFrame:
    """Net effect per key of applying the changes one by one in ``order``.

    Mutable columns come from the key's last change; insert-only columns from its
    first change, NULL included. Also returns the number of changes, the first and
    last event ids and the first and last order values, which make merging
    compacted batches associative. Planned as a partial aggregate, one shuffle by
    key and a final aggregate, so a hot key is reduced before it is shuffled.
    """
    order = change_order() if order is None else order
    key = mapping.key_column
    last = F.struct(*[F.col(c) for c in mapping.mutable_columns], F.col("event_id"),
                    order.alias("order"))
    first = F.struct(*[F.col(c) for c in sorted(mapping.insert_only)], F.col("event_id"),
                     order.alias("order"))
    agg = changes.groupBy(key).agg(
        F.max_by(last, order).alias("last"),
        F.min_by(first, order).alias("first"),
        F.count(F.lit(1)).alias("changes"),
    )
    cols = [F.col(key)]
    for c in mapping.columns:
        src = "first" if c in mapping.insert_only else "last"
        cols.append(F.col(f"{src}.{c}").alias(c))
    cols += [F.col("last.cdc_operation").alias("cdc_operation"),
             F.col("last.cdc_timestamp").alias("cdc_timestamp"),
             F.col("changes"),
             F.col("first.event_id").alias("first_event_id"),
             F.col("last.event_id").alias("last_event_id"),
             F.col("first.order").alias("first_order"),
             F.col("last.order").alias("last_order")]
    return agg.select(*cols)
