"""Removal of sentences that repeat text found earlier in the corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table
from tirage.session import materialize

SENTENCE_END = re.compile(r"[.!?]\s+|[。！？]\s*|\n\s*")
SENTENCES = 2     # in a span at least
LEAST_CHARS = 40  # in a span; shorter ones repeat by chance


def sentence_starts(text: str) -> list[int]:
    """Where each sentence starts, and the end of the text. White space belongs to the sentence before it."""
    starts = [0, *(m.end() for m in SENTENCE_END.finditer(text))]
    return starts if starts[-1] == len(text) else [*starts, len(text)]


def sentence_spans(docs: DataFrame, size: int = SENTENCES, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Every run of ``size`` sentences, longer where these have under ``least_chars`` characters.

    Returns ``doc_id``, ``place`` and ``last`` of the sentences, from 0, and the run's
    hash in two halves. A text of fewer sentences is one run if it is long enough.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, places, ends, hashes = [], [], [], []
            for text in batch["text"]:
                starts = np.array(sentence_starts(text))
                total = len(starts) - 1
                stop = np.maximum(np.arange(total) + min(size, total), np.searchsorted(starts, starts[:-1] + least_chars))
                stop = stop[stop <= total]
                hashes += [xxhash.xxh3_128_digest(text[a:b].rstrip().encode("utf-8", "surrogatepass"))
                           for a, b in zip(starts.tolist(), starts[stop].tolist(), strict=False)]
                counts.append(len(stop))
                places.append(np.arange(len(stop)))
                ends.append(stop - 1)
            if hashes:
                halves = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
                yield pd.DataFrame({
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts), "place": np.concatenate(places),
                    "last": np.concatenate(ends), "hash": halves[:, 0], "check": halves[:, 1]})

    return docs.where("text <> ''").select("doc_id", "text").mapInPandas(
        cut, "doc_id long, place int, last int, hash long, check long")


def repeated_sentences(docs: DataFrame, size: int = SENTENCES, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Sentences covered by a span that occurs earlier, by ``doc_id`` and place.

    Returns ``doc_id``, ``places`` (of the sentences, from 0, sorted) and
    ``first_docs``, the documents that hold the first occurrences. Documents without
    such sentences, null and empty texts have no row. The first of equal spans is
    that of the smallest ``doc_id``, then place; rows that repeat a ``doc_id`` count
    as one document. First occurrences are pre-aggregated and joined back, so a span
    that very many documents share is split over tasks.
    """
    spans = sentence_spans(docs, size, least_chars)
    repeated = materialize(spans.groupBy("hash", "check").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("hash", "check", "first"))
    later = spans.join(repeated, ["hash", "check"]).where(
        "doc_id <> first.doc_id OR place <> first.place")
    return later.groupBy("doc_id").agg(
        F.collect_set(F.struct("place", "last")).alias("runs"), F.collect_set("first.doc_id").alias("first_docs")).select(
        "doc_id", F.array_sort(F.array_distinct(F.flatten(F.transform(
            "runs", lambda r: F.sequence(r["place"], r["last"]))))).alias("places"),
        F.array_sort("first_docs").alias("first_docs"))


def remove_sentences(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents named in ``repeated``, with its columns and the ``text`` that is left."""
    @F.pandas_udf("string")
    def left(texts: pd.Series, places: pd.Series) -> pd.Series:
        kept = []
        for text, gone in zip(texts, places, strict=True):
            starts, gone = sentence_starts(text), set(gone)
            kept.append("".join(text[a:b] for i, (a, b) in enumerate(zip(starts, starts[1:])) if i not in gone))
        return pd.Series(kept, dtype=object)

    held = docs.where("text <> ''").select("doc_id", "text").join(repeated, "doc_id")
    return held.select("doc_id", "places", "first_docs", left("text", "places").alias("text"))


def run_sentence_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat runs of sentences found earlier, and their text without these."""
    docs = corpus_table(spark, folder, "documents")
    return remove_sentences(docs, repeated_sentences(docs))
