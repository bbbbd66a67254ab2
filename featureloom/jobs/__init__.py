"""Predefined analyses of the sensor, advertising, text and vector tables.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Each module ``x`` has a companion
``x_sql`` with equivalent DuckDB queries for results that can be expressed in SQL; the tests
compare the two implementations.
"""
