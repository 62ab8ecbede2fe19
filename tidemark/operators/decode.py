"""Decode, validate and project log messages into typed change records.

All steps are column expressions over one VARIANT parse of each message (kept in
the ``_env`` column), so a whole log is processed in one scan stage with no
shuffle and no Python. Fields are read by path from the parsed envelope; whole
documents are copied out only when a job returns them as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.columns import spread, with_evaluated
from tidemark.functions.timestamps import cluster_time_to_timestamp, rfc3339_to_timestamp
from tidemark.mapping import PLAYERS, TableMapping

UINT32_MAX = 2 ** 32 - 1

REASONS = ("invalid_envelope", "missing_event_id", "missing_operation_type",
           "no_document", "invalid_document")

def env() -> Column:
    """The parsed envelope column added by :func:`decode_envelopes`."""
    return F.col("_env")


def _string_or_null(v: Column) -> Column:
    t = J.type_name(v)
    return v.isNull() | (t == "VOID") | (t == "STRING")


def decode_envelopes(log: DataFrame) -> DataFrame:
    """Add the envelope's fields to each message.

    Adds ``decoded`` and, when decoded, ``event_id``, ``operation_type``,
    ``database``, ``collection``, ``cluster_t``, ``cluster_i``, plus the shapes
    ``document_key_kind`` and ``full_document_kind`` (object, absent, null or
    other) and the parsed envelope ``_env``. A message decodes when its value is
    a JSON object without repeated names whose id and operation are strings (or
    null or absent) and whose cluster time, when given, holds integer T and I
    within 32 unsigned bits.
    """
    parsed = with_evaluated(spread(log), {"_text": J.decode_utf8(F.col("value"))})
    # Each step names the values of the one before several times, and so takes them as evaluated.
    parsed = with_evaluated(parsed, {"_marked": J.parse_marked(F.col("_text"))})
    parsed = with_evaluated(parsed, {"_env": J.whole_value(F.col("_marked"), F.col("_text"))}).drop("_marked")
    parsed = with_evaluated(parsed, {
        "_top": J.fields(env(), ["id", "operation_type", "cluster_time"]),
        "_time": J.fields(env(), ["T", "I"], "cluster_time"),
    })
    top, time = F.col("_top"), F.col("_time")
    parsed = with_evaluated(parsed, {f"_{part}": F.when(
        J.type_name(time[part]) == "BIGINT", F.try_variant_get(time[part], "$", "bigint")) for part in ("T", "I")})
    decoded = (
        top.isNotNull()
        & (F.substring(F.ltrim(F.col("_text"), F.lit(" \t\r\n")), 1, 1) == "{")
        & _string_or_null(top["id"])
        & _string_or_null(top["operation_type"])
        & (J.is_null_or_absent(top["cluster_time"]) | (F.col("_T").between(0, UINT32_MAX) & F.col("_I").between(0, UINT32_MAX)))
    )
    parsed = with_evaluated(parsed, {"decoded": F.coalesce(decoded, F.lit(False))}).drop("_text")
    keep = F.col("decoded")
    parsed = with_evaluated(parsed, {
        "event_id": F.when(keep, J.string_value(top["id"])),
        "operation_type": F.when(keep, J.string_value(top["operation_type"])),
        "document_key_kind": F.when(keep, J.kind_at(env(), "document_key")),
        "full_document_kind": F.when(keep, J.kind_at(env(), "full_document")),
    })
    # Plain columns: jobs that do not use them do not read them.
    return parsed.withColumns({
        "database": F.when(keep, J.string_value(J.field(env(), "namespace", "database"))),
        "collection": F.when(keep, J.string_value(J.field(env(), "namespace", "collection"))),
        "cluster_t": F.when(keep, F.col("_T")),
        "cluster_i": F.when(keep, F.col("_I")),
    }).drop("_top", "_time", "_T", "_I")


def document_json(name: str) -> Column:
    """JSON text of an envelope document (``document_key`` or ``full_document``); NULL when absent or null."""
    kind = F.col(f"{name}_kind")
    return F.when(kind.isin("object", "other"), F.to_json(J.field(env(), name)))


def select_payload(decoded: DataFrame, mapping: TableMapping = PLAYERS) -> DataFrame:
    """Choose the document that supplies the row and read its mapped fields.

    ``payload_source`` is ``document_key`` for an exact ``delete`` or when the
    envelope has no ``full_document`` field, else ``full_document`` (also when it
    is JSON null). ``payload_kind`` is that document's shape. Each mapped field of
    the payload is added as a VARIANT column ``_f_<field>`` (NULL when absent).
    """
    use_key = (F.col("operation_type") == "delete") | (F.col("full_document_kind") == "absent")
    chosen = with_evaluated(decoded, {
        "payload_source": F.when(F.col("decoded"), F.when(
            use_key, F.lit("document_key")).otherwise(F.lit("full_document"))),
        "payload_kind": F.when(use_key, F.col("document_key_kind")).otherwise(
            F.col("full_document_kind")),
    })
    from_key = F.col("payload_source") == "document_key"
    names = list(dict.fromkeys([mapping.key_field] + [f.path for f in mapping.fields]))
    chosen = with_evaluated(chosen, {"_fields": F.when(
        F.col("payload_kind") == "object",
        F.when(from_key, J.fields(env(), names, "document_key")).otherwise(J.fields(env(), names, "full_document")))})
    return chosen.select("*", *[F.col("_fields")[name].alias(f"_f_{name}") for name in names]).drop("_fields")


def payload_json() -> Column:
    """JSON text of the chosen payload; NULL when absent or JSON null."""
    kind = F.col("payload_kind")
    doc = F.when(F.col("payload_source") == "document_key", J.field(env(), "document_key")).otherwise(
        J.field(env(), "full_document"))
    return F.when(kind.isin("object", "other"), F.to_json(doc))


def _problem_columns(mapping: TableMapping) -> dict[str, Column]:
    """For each mapped field with a type to keep, how an object's value breaks it, or NULL."""
    checks = {}
    for name, kind in mapping.checked_fields:
        v = F.col(f"_f_{name}")
        if kind == "string":
            problem = J.string_problem(v)
        elif kind == "int32":
            problem = J.integer_problem(v, "int")
        else:
            problem = J.integer_problem(v, "bigint")
        if kind == "quotable_int64":
            problem = F.when(J.quoted_integer(v).isNull(), problem)
        checks[name] = problem
    return checks


def field_problems(mapping: TableMapping = PLAYERS) -> Column:
    """Array of (field, problem) structs for every mapped field that breaks its type.

    A payload that is not an object yields one entry, ``(payload)``/``other_type``.
    Requires the columns added by :func:`select_payload`.
    """
    checks = [F.struct(F.lit(name).alias("field"), problem.alias("problem")) for name, problem in _problem_columns(mapping).items()]
    per_field = F.filter(F.array(*checks), lambda s: s["problem"].isNotNull())
    not_object = F.array(F.struct(F.lit("(payload)").alias("field"),
                                  F.lit("other_type").alias("problem")))
    kind = F.col("payload_kind")
    return (F.when(kind == "object", per_field)
            .when(kind == "other", not_object)
            .otherwise(F.array().cast("array<struct<field:string,problem:string>>")))


def _has_problem(mapping: TableMapping) -> Column:
    """Whether :func:`field_problems` has an entry, without listing them."""
    return (F.col("payload_kind") == "other") | F.coalesce(*_problem_columns(mapping).values()).isNotNull()


def validate(decoded: DataFrame, mapping: TableMapping = PLAYERS) -> DataFrame:
    """Add ``reject_reason``: the first rule a message breaks, checked in order, or NULL."""
    with_payload = select_payload(decoded, mapping)
    reason = (
        F.when(~F.col("decoded"), F.lit("invalid_envelope"))
        .when(F.coalesce(F.col("event_id"), F.lit("")) == "", F.lit("missing_event_id"))
        .when(F.coalesce(F.col("operation_type"), F.lit("")) == "", F.lit("missing_operation_type"))
        .when(~F.col("payload_kind").isin("object", "other"), F.lit("no_document"))
        .when(_has_problem(mapping), F.lit("invalid_document"))
    )
    return with_evaluated(with_payload, {"reject_reason": reason})


def project_record(validated: DataFrame, mapping: TableMapping = PLAYERS) -> DataFrame:
    """Typed replica record for each accepted message.

    The key is the payload's key field when it is a non-empty string, else the
    event id. Missing or null fields take their default; times are parsed from
    RFC 3339 strings and are NULL otherwise. Adds the change columns
    ``cdc_operation`` (verbatim) and ``cdc_timestamp`` (cluster seconds), and
    ``cluster_t``/``cluster_i`` defaulted to 0.
    """
    times = [fm for fm in mapping.fields if fm.kind == "timestamp"]
    texts = {"_key": J.string_value(F.col(f"_f_{mapping.key_field}"))} | {
        f"_text_{fm.path}": J.string_value(F.col(f"_f_{fm.path}")) for fm in times}
    parsed = {f"_time_{fm.path}": rfc3339_to_timestamp(F.col(f"_text_{fm.path}")) for fm in times}
    doc_key = F.col("_key")
    cols = {
        "has_cluster_time": F.col("cluster_t").isNotNull(),
        "cluster_t": F.coalesce(F.col("cluster_t"), F.lit(0)).cast("long"),
        "cluster_i": F.coalesce(F.col("cluster_i"), F.lit(0)).cast("long"),
        "from_event_id": F.coalesce(doc_key, F.lit("")) == "",
        mapping.key_column: F.when(F.coalesce(doc_key, F.lit("")) == "", F.col("event_id")).otherwise(doc_key),
    }
    for fm in mapping.fields:
        v = F.col(f"_f_{fm.path}")
        if fm.kind in ("string", "optional_string"):
            value = F.coalesce(J.string_value(v), F.lit(fm.default))
        elif fm.kind == "string_list":
            value = F.coalesce(J.string_list(v), F.array(*map(F.lit, fm.default)).cast("array<string>"))
        elif fm.kind == "int32":
            value = F.coalesce(F.try_variant_get(v, "$", "int"), F.lit(fm.default)).cast("int")
        elif fm.kind == "quotable_int64":
            value = F.coalesce(J.quoted_integer(v), F.try_variant_get(v, "$", "bigint"), F.lit(fm.default)).cast("long")
        elif fm.kind == "int64":
            value = F.coalesce(F.try_variant_get(v, "$", "bigint"), F.lit(fm.default)).cast("long")
        else:
            value = F.col(f"_time_{fm.path}")
        cols[fm.column] = value
    cols["cdc_operation"] = F.col("operation_type")
    cols["cdc_timestamp"] = cluster_time_to_timestamp(F.col("cluster_t"))
    evaluated = with_evaluated(validated, texts)
    if times:
        evaluated = with_evaluated(evaluated, parsed)
    return evaluated.withColumns(cols).drop(*texts, *parsed)


def envelope_columns(decoded: DataFrame) -> DataFrame:
    """Public form of decoded envelopes: documents as JSON text, NULL for JSON null."""
    return decoded.select(
        "topic", "partition", "offset", "decoded", "event_id", "operation_type",
        "database", "collection", "cluster_t", "cluster_i",
        document_json("document_key").alias("document_key"),
        document_json("full_document").alias("full_document"),
    )


def players_messages(log: DataFrame, mapping: TableMapping = PLAYERS) -> DataFrame:
    """Messages of the mapping's topic (the filter reaches the Parquet scan)."""
    return log.where(F.col("topic") == mapping.topic)


def validated_messages(log: DataFrame, mapping: TableMapping = PLAYERS) -> DataFrame:
    """Decoded and validated messages of the mapping's topic, one per log row."""
    return validate(decode_envelopes(players_messages(log, mapping)), mapping)


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); rows equal there are copies of one message."""
    return df.dropDuplicates(["topic", "partition", "offset"])
