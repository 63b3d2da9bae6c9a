"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Each module has a ``<module>_sql`` counterpart with reference implementations in plain DuckDB SQL. The tests
compare their results.
"""
