"""Event ids and positions of change-feed events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.json import field, string_value


def derive_event_id(raw_id: Column) -> Column:
    """String event id from an extended-JSON change id.

    A resume token ``{"_data": s}`` gives s as written, an object id
    ``{"$oid": h}`` gives h in lower case, a JSON string gives itself, and any
    other value keeps its JSON text unchanged.
    """
    v = F.try_parse_json(raw_id)
    data = string_value(field(v, "_data"))
    oid = string_value(field(v, "$oid"))
    return F.coalesce(data, F.lower(oid), string_value(v), raw_id)


def document_id(document_key: Column) -> Column:
    """The ``_id`` of an extended-JSON key document: a string as is, ``{$oid: h}`` as lower-case h."""
    v = F.try_parse_json(document_key)
    key = field(v, "_id")
    return F.coalesce(string_value(key), F.lower(string_value(field(key, "$oid"))))


def token_cluster_time(token: Column) -> tuple[Column, Column]:
    """(T, I) encoded in a resume token: hex digits 3-10 and 11-18."""
    t = F.conv(F.substring(token, 3, 8), 16, 10).try_cast("long")
    i = F.conv(F.substring(token, 11, 8), 16, 10).try_cast("long")
    return t, i


def usable_token(token: Column) -> Column:
    """A saved token can be resumed from when it holds at least 18 hex digits starting '82'."""
    return F.coalesce(token.rlike(r"^82[0-9A-Fa-f]{16}[0-9A-Fa-f]*\z"), F.lit(False))
