"""Exact top-k search by inner product with a three-phase uniform threshold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table
from tirage.session import materialize

SCALE = 1024
LISTS = 2           # slices of the dimensions, each with its own list of partial scores
QUERY_BLOCK = 2048  # about so many queries and rows meet in one task
ROW_BLOCK = 8192
QUERIES_AT_ONCE = 256


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(1024 x), of the rows that can take part.

    Vectors that are null or hold a null, infinite or NaN component are left out.
    """
    known = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(known).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v"))


def _matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    padded = np.zeros((len(vectors), dimensions))
    for i, v in enumerate(vectors):
        padded[i, :len(v)] = v
    return padded


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each line."""
    k = min(k, scores.shape[1])
    return np.argpartition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k:]


def _scored(queries: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Some of the queries at a time, with their partial scores against the rows in each list.

    A query's own row scores minus infinity.
    """
    dimensions = max(queries["asked"].str.len().max(), rows["v"].str.len().max(), LISTS)
    edges = np.linspace(0, dimensions, LISTS + 1).astype(int)
    values = _matrix(rows["v"], dimensions)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries.iloc[start:start + QUERIES_AT_ONCE]
        asked = _matrix(some["asked"], dimensions)
        own = some["query_id"].to_numpy()[:, None] == rows["vec_id"].to_numpy()[None, :]
        yield some, [np.where(own, -np.inf, asked[:, a:b] @ values[:, a:b].T)
                     for a, b in zip(edges, edges[1:], strict=False)]


def _result(some: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray, chosen: np.ndarray) -> pd.DataFrame:
    line, place = np.nonzero(chosen & (scores > -np.inf))
    return pd.DataFrame({"query_id": some["query_id"].to_numpy()[line], "vec_id": rows["vec_id"].to_numpy()[place],
                         "score": scores[line, place].astype(np.int64)})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every query.

    Both tables have ``vec_id`` and ``v``, whole numbers as doubles; sums are exact
    below 2**53, and a shorter vector counts as padded with zeros. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. A row is never its own query's result. Queries with fewer rows get
    all of them; of a repeated ``vec_id`` the greatest vector counts, once.

    The dimensions are cut into lists of partial scores. First, every block of rows
    gives the full scores of the best of each list, and the k-th highest of all is a
    cutoff that the true results reach. A row that reaches it has at least an equal
    share of it in some list, so only rows with such an entry are collected next.
    Their full scores are resolved and ranked. Queries and rows meet in blocks of
    bounded size.
    """
    rows = materialize(vectors.groupBy("vec_id").agg(F.max("v").alias("v")))
    asked = materialize(queries.groupBy("vec_id").agg(F.max("v").alias("v")).toDF("query_id", "asked"))
    row_blocks, query_blocks = rows.count() // ROW_BLOCK + 1, asked.count() // QUERY_BLOCK + 1

    def block(name: str, n: int):
        return F.pmod(F.xxhash64(name), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    by_block = rows.select("vec_id", "v", block("vec_id", row_blocks).alias("r"), every(query_blocks).alias("q"))

    def against_rows(some_queries: DataFrame, search: Callable) -> DataFrame:
        placed = some_queries.select("*", block("query_id", query_blocks).alias("q"), every(row_blocks).alias("r"))
        return placed.groupBy("r", "q").cogroup(by_block.groupBy("r", "q")).applyInPandas(
            search, "query_id long, vec_id long, score long")

    nothing = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    def local_best(some_queries: pd.DataFrame, some_rows: pd.DataFrame) -> pd.DataFrame:
        found = [nothing]
        if len(some_queries) and len(some_rows):
            for some, lists in _scored(some_queries, some_rows):
                total, chosen = sum(lists), np.zeros(lists[0].shape, dtype=bool)
                for scores in lists:
                    np.put_along_axis(chosen, _best(scores, k), True, axis=1)
                found.append(_result(some, some_rows, total, chosen))
        return pd.concat(found)

    def above_cutoff(some_queries: pd.DataFrame, some_rows: pd.DataFrame) -> pd.DataFrame:
        found = [nothing]
        if len(some_queries) and len(some_rows):
            for some, lists in _scored(some_queries, some_rows):
                cutoff = some["cutoff"].to_numpy()[:, None]
                enough = np.logical_or.reduce([scores >= cutoff / LISTS for scores in lists])
                total = np.where(enough, sum(lists), -np.inf)
                found.append(_result(some, some_rows, total, total >= cutoff))
        return pd.concat(found)

    def ranked(found: DataFrame) -> DataFrame:
        return found.selectExpr("query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
                                " AS rank", "vec_id", "score").where(F.col("rank") <= k)

    cutoffs = ranked(against_rows(asked, local_best)).where(F.col("rank") == k).select(
        "query_id", F.col("score").cast("double").alias("cutoff"))
    known = asked.join(cutoffs, "query_id", "left").fillna(float("-inf"), ["cutoff"])
    return ranked(against_rows(known, above_cutoff))


def run_top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = integer_vectors(corpus_table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
