"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains one ``<table>.parquet`` per input table. The queries read it as of
:data:`panelcast.plans.inputs.SNAPSHOT_DATE` unless they are given another ``history``.

Each query module has a matching ``*_sql`` module with reference implementations in DuckDB SQL,
written for clarity rather than speed. The tests compare the two.
"""
