"""End-to-end runs of every job and report over an extract of the store's source tables.

A plan takes ``(spark, data_dir)``, where ``data_dir`` holds the tables described in
:mod:`footfall.sources.extract`, and returns its result as a DataFrame. Plans that write use a new
lake under the session's shared scratch directory, so they are safe to run alongside production.

Each constant ending in ``_SQL`` is the DuckDB reference query for the plan above it, written for
clarity rather than scale. The tests compare each plan's output with its reference query.
"""
