"""Access to the text corpus tables: documents, pages, embeddings and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tirage.sources.tables import table_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, with the columns its files have."""
    return spark.read.parquet(table_path(folder, name))
