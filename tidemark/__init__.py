"""tidemark: change-data-capture replication as Spark DataFrame jobs.

A document collection's change feed is normalized into JSON change envelopes,
published to a message log, decoded and validated, and folded into a keyed
replica table with soft deletes and write-once creation times. Every step is a
DataFrame -> DataFrame function, so the same code runs in batch jobs and inside
Structured Streaming micro-batches.
"""

from tidemark.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
