"""Members of guilds and the state of their players at the time, across two captured collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.timestamps import cluster_time_to_timestamp
from tidemark.operators.decode import decode_envelopes, env
from tidemark.operators.merge import DELETE
from tidemark.operators.sequences import with_latest
from tidemark.session import scratch_table

GUILDS_TOPIC = "cdc.game.guilds"
PLAYER_COLUMNS = ("username", "level", "score", "cdc_operation")


def guild_memberships(log: DataFrame, topic: str = GUILDS_TOPIC) -> DataFrame:
    """A row for each guild change and distinct member that its document names.

    Deletes and documents without a list of members give none. Of differing copies of a change,
    the one at the greatest log position counts.
    """
    decoded = decode_envelopes(log.where(F.col("topic") == topic)).where(
        "event_id <> '' and operation_type <> '' and full_document_kind = 'object'").where(F.col("operation_type") != DELETE)
    members = F.try_variant_get(J.field(env(), "full_document", "members"), "$", "array<variant>")
    changes = decoded.select(
        "event_id", "partition", "offset", F.coalesce("cluster_t", F.lit(0)).alias("cluster_t"), F.coalesce("cluster_i", F.lit(0)).alias("cluster_i"),
        J.string_value(J.field(env(), "full_document", "_id")).alias("guild_id"),
        F.array_distinct(F.array_compact(F.transform(members, J.string_value))).alias("members")).where("members is not null")
    copy = F.struct("cluster_t", "cluster_i", "guild_id", "members")
    latest = changes.groupBy("event_id").agg(F.max_by(copy, F.struct("partition", "offset")).alias("c"))
    return latest.select("event_id", "c.cluster_t", "c.cluster_i", "c.guild_id", F.explode("c.members").alias("member_id"))


def members_as_of(memberships: DataFrame, player_changes: DataFrame, replica: DataFrame) -> DataFrame:
    """Each membership with the player's row as it stood just before the guild changed.

    Players' changes count by their place in change order, not by their arrival. Prior replica
    rows stand before all changes. Changes and memberships of a player are sorted together hour
    by hour, so neither a player with very many changes nor one in very many guilds needs a
    task of its own.
    """
    state = F.struct(*PLAYER_COLUMNS).alias("state")
    order = ["cluster_t", "cluster_i", "event_id"]
    prior = replica.select("id", F.lit(-1).cast("long").alias("cluster_t"), F.lit(0).cast("long").alias("cluster_i"), F.lit("").alias("event_id"), state)
    states = prior.unionByName(player_changes.select("id", *order, state)).withColumn("is_state", F.lit(True))
    asked = memberships.select(F.col("member_id").alias("id"), *order, "guild_id", F.lit(False).alias("is_state"))
    both = asked.unionByName(states, allowMissingColumns=True).withColumn("hour", F.floor(F.col("cluster_t") / 3600))
    # At the same place in change order, a membership sorts before a change and does not see it.
    placed = with_latest(scratch_table(both, "members-and-changes"), ["id"], "hour", [*order, "is_state"], "state", "then")
    return placed.where(~F.col("is_state")).select(
        "event_id", "guild_id", cluster_time_to_timestamp(F.col("cluster_t")).alias("happened_at"),
        F.col("id").alias("member_id"), *[F.col(f"then.{c}").alias(c) for c in PLAYER_COLUMNS])
