"""Jobs that start from whole collections or look across several of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.mapping import PLAYERS
from tidemark.operators.capture import encode, snapshot_changes, to_messages
from tidemark.operators.changes import accepted_changes
from tidemark.operators.membership import guild_memberships, members_as_of
from tidemark.operators.positions import appended
from tidemark.operators.relational import write_relational_tables
from tidemark.plans.replication import replayed
from tidemark.plans.streams import source_documents
from tidemark.session import scratch_table, work_dir
from tidemark.sources.tables import read_log, read_table


def initial_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The replica built from nothing but the log, once the source's existing documents are in it too.

    The documents are published behind the end of the log, in a folder of their own, but come
    before all captured changes in change order. Publishing them again changes nothing.
    """
    log = read_log(spark, folder)
    documents = source_documents(read_table(spark, folder, "player_docs"))
    messages = to_messages(encode(snapshot_changes(documents)), PLAYERS.topic)
    return replayed(log.unionByName(scratch_table(appended(messages, log), "log")))


def guild_members_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every guild change with its members' player rows as they stood at that moment."""
    log = read_log(spark, folder)
    return members_as_of(guild_memberships(log), accepted_changes(log), read_table(spark, folder, "replica_players"))


def collections_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The current documents of every collection in the log as typed tables, with a child table per list.

    The tables are written under the shared checkpoint folder. The result holds all their values,
    one a row, with the type that each path was given.
    """
    return write_relational_tables(read_log(spark, folder), work_dir(spark, "collection-tables"))
