"""Structured Streaming versions of the ingest, derivation and evaluation jobs.

Every query keeps a checkpoint and writes idempotently (a file sink with its
commit log, or a ``foreachBatch`` that overwrites what its batch id owns), so a
stopped query resumes without losing or repeating rows.
"""
