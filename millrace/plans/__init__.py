"""Batch jobs, with one package per business domain.

A job takes ``(spark, source)`` and returns a DataFrame. ``source`` is the directory of the raw tables, or a mapping
from table name to DataFrame. Jobs that write tables also take ``out_dir``. Each package's ``sql`` module defines
the expected results in DuckDB SQL, and the tests compare job output against them.
"""
