"""Predefined queries: functions that take ``(spark, data_dir)`` and analyze a directory of flow tables.

Each ``x_sql`` module holds the DuckDB SQL equivalents of the queries in module ``x``, where expressible in SQL.
"""
