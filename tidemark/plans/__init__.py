"""Predefined jobs that run on a data folder, grouped by area.

A job is a function that takes a Spark session and a data folder (see ``tidemark.sources.tables``) and
returns a DataFrame. All other arguments have defaults. Jobs that write data take an ``output`` folder,
which defaults to a new folder under ``spark.checkpoint.dir``.

Most jobs have a ``<job>.sql`` file in the same directory: a DuckDB query that defines the expected
result for the default arguments. The tests compare the job's output against it.
"""
