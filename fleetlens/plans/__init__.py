"""Runnable jobs: each reads the fleet tables under a base path and returns a DataFrame.

Every job has the signature ``job(spark, base) -> DataFrame``; the operators it
composes live in :mod:`fleetlens.operators`.  Jobs that write (tables, text
files, checkpoints) put their output under the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
