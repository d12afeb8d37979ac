"""Operators of a training-data pipeline: scoring, archives, mixing, deduplication, extraction, search and tokens.

Each module holds one operator over a DataFrame and a job ``(spark, data_dir) -> DataFrame`` that applies it to a
stored table. Nothing else in the library imports this package.
"""
