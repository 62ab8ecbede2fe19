"""Column helpers for wide expression pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_evaluated(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that later expressions reference many times, evaluated once per row.

    The optimizer inlines a projected alias into every expression and filter that
    uses it. For a parsed document referenced by dozens of field checks that would
    repeat the parse and blow up the plan. Producing the columns through a
    one-element ``inline`` generator keeps them as plain attributes downstream;
    the generator is code-generated and adds no shuffle.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))


TASKS_SETTING = "spark.tidemark.decodeTasks"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to as many tasks as the session setting ``spark.tidemark.decodeTasks`` says.

    Decoding messages is bound by the CPU. A log in many files or row groups is read by many
    tasks anyway and needs no setting. One in a single row group is read by one task; with the
    setting, its raw messages are first dealt out evenly. Results do not depend on it.
    """
    tasks = df.sparkSession.conf.get(TASKS_SETTING, None)
    return df.repartition(int(tasks)) if tasks and not df.isStreaming else df
