"""Read the raw input tables of a dataset folder.

A dataset folder holds one Parquet table per name (``{folder}/{name}.parquet``). Reads declare
nothing beyond the path, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("tournament_docs", "site_pages", "card_pages", "card_sets")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside dataset folder ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one raw table."""
    return spark.read.parquet(table_path(base_dir, name))


def tournament_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered tournament documents: one row per delivery, copies and partial versions included."""
    return read_table(spark, base_dir, "tournament_docs")


def site_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched pages of the results site, one row per fetch."""
    return read_table(spark, base_dir, "site_pages")


def card_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched card pages, one row per fetch."""
    return read_table(spark, base_dir, "card_pages")


def card_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed set order: ``set_code`` and its ``set_rank`` (higher is newer)."""
    return read_table(spark, base_dir, "card_sets")
