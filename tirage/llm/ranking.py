"""Ranked lexical search that scores documents with equal word counts once."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table
from tirage.session import materialize

BLOCK_CHARS = 1 << 23   # about so many characters of items are searched for at once
SLICE_BYTES = 1 << 22   # of a text, split into terms at once
CLASSES_AT_ONCE = 4096
NOT_TERM = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def count_terms(text: str | None) -> Counter:
    """Terms of a text: runs of ASCII letters and digits and anything beyond ASCII, with A-Z lower-cased."""
    data = (text or "").encode("utf-8", "surrogatepass").lower().translate(NOT_TERM)
    counts: Counter = Counter()
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE_BYTES)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that so many of the documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Items:
    """Some items and their terms, numbered."""

    def __init__(self, rows: list):
        counted = [count_terms(row.text) for row in rows]
        self.ids = np.array([row.item_id for row in rows], dtype=np.int64)
        self.terms = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
        # For every term, the items that have it and how often.
        self.holders: list[list[int]] = [[] for _ in self.terms]
        self.repeats: list[list[int]] = [[] for _ in self.terms]
        for item, counts in enumerate(counted):
            for term, n in counts.items():
                self.holders[self.terms[term]].append(item)
                self.repeats[self.terms[term]].append(n)


def term_bags(docs: DataFrame, items: Items) -> DataFrame:
    """``doc_id``, ``size`` (terms of the text, with repeats), and its ``terms`` among the items' with their ``counts``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                found = count_terms(text)
                sizes.append(found.total())
                bag = sorted((items.terms[t], found[t]) for t in found.keys() & items.terms.keys())
                terms.append([t for t, _ in bag])
                counts.append([n for _, n in bag])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": sizes, "terms": terms, "counts": counts})

    return docs.select("doc_id", "text").mapInPandas(
        count, "doc_id long, size long, terms array<int>, counts array<int>")


def document_classes(bags: DataFrame, k: int) -> DataFrame:
    """Documents with equal ``m``, ``terms`` and ``counts`` as one row, with the ``k`` smallest ids as ``members``.

    Rows are brought together by a hash and told apart by the values themselves. Of a
    class, every task passes on the ``k`` smallest ids only, however many it has.
    """
    same = "hash, m, terms, counts"
    return (bags.selectExpr("*", "xxhash64(m, terms, counts) AS hash")
            .selectExpr("*", f"row_number() OVER (PARTITION BY {same} ORDER BY doc_id) AS place")
            .where(F.col("place") <= k)
            .groupBy("hash", "m", "terms", "counts").agg(F.sort_array(F.collect_list("doc_id")).alias("members")))


def _search(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """The best documents for some of the items."""
    items = Items(rows)
    bags = materialize(term_bags(docs, items))
    documents, length = bags.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    holding = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(items.terms))], dtype=np.int64)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CLASSES_AT_ONCE):
                some = batch.iloc[start:start + CLASSES_AT_ONCE]
                yield _best(items, weights, some, k)

    scored = document_classes(
        bags.where("doc_id IS NOT NULL AND size(terms) > 0").withColumn("m", F.expr(f"75 + (25 * size * {documents}) div {length or 1}")), k
    ).select("m", "terms", "counts", "members").mapInPandas(score, "item_id long, score long, members array<long>")
    return scored.select("item_id", "score", F.explode("members").alias("doc_id"))


def _best(items: Items, weights: np.ndarray, classes: pd.DataFrame, k: int) -> pd.DataFrame:
    """For every item, the ``k`` best of some classes; of equal scores, those with the smallest first member."""
    sizes = classes["terms"].str.len().to_numpy()
    terms, counts = np.concatenate(classes["terms"].to_numpy()), np.concatenate(classes["counts"].to_numpy()).astype(np.int64)
    owners, m = np.repeat(np.arange(len(classes)), sizes), np.repeat(classes["m"].to_numpy(), sizes)
    parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * m))
    order = np.argsort(terms, kind="stable")
    scores = np.zeros((len(items.ids), len(classes)), dtype=np.int64)
    for places in np.split(order, np.flatnonzero(np.diff(terms[order])) + 1):
        term = terms[places[0]]
        for item, repeats in zip(items.holders[term], items.repeats[term], strict=True):
            scores[item, owners[places]] += repeats * parts[places]

    first = classes["members"].str[0].to_numpy()
    found = []
    for item, line in enumerate(scores):
        known = np.flatnonzero(line > 0)
        if len(known) > k:
            least = np.partition(line[known], len(known) - k)[len(known) - k]
            known = known[line[known] >= least]
            known = known[np.lexsort((first[known], -line[known]))[:k]]
        found.append(pd.DataFrame({"item_id": items.ids[item], "score": line[known],
                                   "members": classes["members"].to_numpy()[known]}))
    return pd.concat(found)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item best by the words they share.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A
    shared term counts by its weight (rare ones more), by its occurrences in the document
    (each further one less) and by the document's length. Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``, a whole number above 0; ties go to the
    smaller ``doc_id``.

    Documents are reduced to the terms that items have. Those that are then equal form a
    class, which is scored once. Items are searched for in blocks of bounded size, each
    against all documents.

    Null and empty texts match nothing. Every row of ``docs`` is a document, also if it
    repeats a ``doc_id``; those without one are left out of the result, but counted. Of
    items that repeat an ``item_id`` the greatest text counts. Other columns are ignored.
    """
    known = materialize(items.where("item_id IS NOT NULL").groupBy("item_id").agg(F.max("text").alias("text"))
                        .where("text IS NOT NULL"))
    blocks = (known.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    placed = known.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    found = [_search(docs, rows, k) for block in range(blocks)
             if (rows := placed.where(F.col("block") == block).orderBy("item_id").collect())]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found).selectExpr(
        "item_id", "row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank", "doc_id", "score"
    ).where(F.col("rank") <= k)


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents closest to every benchmark item."""
    return rank_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
