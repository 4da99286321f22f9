"""Predefined queries over a directory of captured tables. Each takes ``(spark, data_dir)``.

The matching ``*_sql`` modules define equivalent reference queries in DuckDB SQL, which the tests
compare against the Spark results.
"""
