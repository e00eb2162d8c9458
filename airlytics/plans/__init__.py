"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries compose sources, operators and jobs with the standard parameters. Any data they write goes
to a new directory under ``spark.checkpoint.dir``. A ``<NAME>_SQL`` constant next to a query is an
independent reference implementation in DuckDB SQL, and the tests compare the two.
"""
