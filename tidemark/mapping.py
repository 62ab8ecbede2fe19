"""Table mappings: how change documents become typed replica rows.

One mapping replaces the four hand-written copies of a target schema (parser,
record type, upsert statement and DDL): it names the key field, each column's
document path, type and default, and which columns are written only once.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


LENIENT = ("timestamp", "optional_string", "string_list")
"""Kinds of fields whose values, if of another type, give the default and reject nothing."""


@dataclass(frozen=True)
class FieldMapping:
    column: str
    path: str
    kind: str  # "string", "int32", "int64", "quotable_int64" (maybe written as a string) or one of LENIENT
    default: object = None


@dataclass(frozen=True)
class TableMapping:
    """Target table of one replicated collection."""

    database: str
    collection: str
    topic: str
    key_column: str
    key_field: str
    fields: tuple[FieldMapping, ...]
    insert_only: frozenset[str] = field(default_factory=frozenset)

    @property
    def namespace(self) -> str:
        return f"{self.database}.{self.collection}"

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def mutable_columns(self) -> list[str]:
        """Columns every change overwrites, plus the two change columns."""
        return [c for c in self.columns if c not in self.insert_only] + [
            "cdc_operation", "cdc_timestamp"]

    @property
    def replica_columns(self) -> list[str]:
        return [self.key_column] + self.columns + ["cdc_operation", "cdc_timestamp"]

    @property
    def checked_fields(self) -> list[tuple[str, str]]:
        """(document field, kind) pairs whose JSON type can reject a message."""
        out = [(self.key_field, "string")]
        out += [(f.path, f.kind) for f in self.fields if f.kind not in LENIENT]
        return out


# The game's players collection: the replica table `players`, keyed by `id`.
PLAYERS = TableMapping(
    database="game",
    collection="players",
    topic="cdc.game.players",
    key_column="id",
    key_field="_id",
    fields=(
        FieldMapping("username", "username", "string", ""),
        FieldMapping("level", "level", "int32", 0),
        FieldMapping("score", "score", "int64", 0),
        FieldMapping("created_at", "created_at", "timestamp", None),
        FieldMapping("updated_at", "updated_at", "timestamp", None),
    ),
    insert_only=frozenset({"created_at"}),
)

# The same table with levels of 64 bits that may come quoted.
PLAYERS_WIDE_LEVEL = replace(PLAYERS, fields=tuple(
    replace(f, kind="quotable_int64") if f.column == "level" else f for f in PLAYERS.fields))

# The same table with two more of the documents' fields.
PLAYERS_WITH_ITEMS = replace(PLAYERS, fields=(
    *PLAYERS.fields, FieldMapping("region", "region", "optional_string", ""), FieldMapping("inventory", "inventory", "string_list", ())))
