"""Repeated passages found with a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table
from tirage.session import work_dir

WINDOW = 26        # one suffix at least is kept of so many words in a row
PREFIX_WORDS = 24  # words over which suffixes are compared first
LEAST_WORDS = 50  # in a passage
PASSAGES = "doc_id long, start int, end int, key long"
BLANKS = bytes.maketrans(b"\t\n\r\f\v", b"     ")
BASE = 0x9E3779B97F4A7C15 | 1


class SuffixPicker:
    """Picks word starts by content, so that equal passages keep equal suffixes."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = 1 << size.bit_length()
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))

    def _hashes(self, text: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The text's bytes, where each run of ``size`` words starts and ends in them, and its hash."""
        data = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(BLANKS), dtype=np.uint8)
        self._grow(len(data) + 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], data == 32, [True]]).astype(np.int8)))
        begins, ends = edges[::2][:max(0, len(edges) // 2 - size + 1)], edges[1::2][size - 1:]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        hashes = (sums[ends] - sums[begins]) * self.inverses[begins]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return data, begins, ends, hashes ^ hashes >> np.uint64(29)

    def pick(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of the kept suffixes and the hash of each one's first words."""
        hashes = self._hashes(text, PREFIX_WORDS)[-1]
        if not len(hashes):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        window = min(WINDOW, len(hashes))
        lowest = np.lib.stride_tricks.sliding_window_view(hashes, window).min(axis=1)
        around = np.concatenate([np.zeros(window - 1, np.uint64), lowest, np.zeros(window - 1, np.uint64)])
        kept = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(around, window).max(axis=1) == hashes)
        # Of a repeated word's many equal suffixes, as few as still have one in every window.
        follows = np.concatenate([[False], (np.diff(kept) == 1) & (hashes[kept[1:]] == hashes[kept[:-1]]), [False]])
        place = np.arange(len(kept)) - np.maximum.accumulate(np.where(follows[:-1], 0, np.arange(len(kept))))
        kept = kept[(place % WINDOW == 0) | ~follows[1:]]
        return kept, hashes[kept].view(np.int64)

    def passages(self, text: str, suffixes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last (exclusive) character and hash of the runs of ``size`` words that may hold a kept suffix first.

        Of the first WINDOW words of any run, one at least starts a kept suffix.
        """
        data, begins, ends, hashes = self._hashes(text, size)
        near = np.unique(suffixes[:, None] - np.arange(WINDOW))
        near = near[(near >= 0) & (near < len(hashes))]
        chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        return chars[begins[near]], chars[ends[near]], hashes[near].view(np.int64)


def sparse_suffixes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``word`` and ``key`` of the suffixes kept of every text."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        picker = SuffixPicker()
        for batch in batches:
            found = [picker.pick(x) for x in batch["text"]]
            if found:
                yield pd.DataFrame({
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(w) for w, _ in found]),
                    "word": np.concatenate([w for w, _ in found]), "key": np.concatenate([k for _, k in found])})

    return docs.where("text IS NOT NULL").select("doc_id", "text").mapInPandas(pick, "doc_id long, word int, key long")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``least_words`` or more words that occur earlier in the corpus.

    Returns ``doc_id``, ``start`` and ``end`` (characters, end exclusive) and
    ``first_doc_id``, the smallest document with a part of it. First is what has the
    smallest ``doc_id``, then place, so the first occurrence itself is not returned.
    Null, empty and short texts have none; rows that repeat a ``doc_id`` count as one
    document and must have the same text; other columns are ignored.

    Only suffixes at minimisers are kept: the places whose next words hash lowest in
    some window. Sorted by these words, equal ones are neighbours, and every repeated
    passage has one near its start. Around these, all runs of ``least_words`` words are
    compared with each other, not only with the first that has the suffix, which may
    share less. Equal ones are pre-aggregated and joined back, so that many are split
    over tasks; those that overlap make one passage.
    """
    if least_words < WINDOW + PREFIX_WORDS:
        raise ValueError(f"least_words must be {WINDOW + PREFIX_WORDS} or more")
    docs = docs.select("doc_id", "text")
    suffixes = sparse_suffixes(docs)
    shared = suffixes.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    by_doc = suffixes.join(shared, "key").groupBy("doc_id").agg(F.collect_set("word").alias("words"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        picker = SuffixPicker()
        for batch in batches:
            found = [picker.passages(text, np.asarray(words), least_words)
                     for text, words in zip(batch["text"], batch["words"], strict=True)]
            if found:
                start, end, key = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(x) for x, _, _ in found]),
                                    "start": start, "end": end, "key": key})

    texts = docs.where("text <> ''").groupBy("doc_id").agg(F.max("text").alias("text"))
    # Written as Parquet, which takes a third of the room of a checkpoint.
    target = work_dir(docs.sparkSession, "passages")
    texts.join(by_doc, "doc_id").mapInPandas(cut, PASSAGES).write.parquet(target)
    passages = docs.sparkSession.read.schema(PASSAGES).parquet(target)
    first = passages.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    matches = passages.join(first.where("n > 1").select("key", "first"), "key").where(
        "doc_id <> first.doc_id OR start <> first.start").selectExpr("doc_id", "start", "end", "first.doc_id AS first_doc_id")
    earlier = "PARTITION BY doc_id ORDER BY start, end"
    return (matches.selectExpr(
        "*", f"max(end) OVER ({earlier} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached")
        .selectExpr("*", f"count_if(reached IS NULL OR start > reached) OVER ({earlier} ROWS UNBOUNDED PRECEDING)"
                    " AS passage")
        .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                          F.min("first_doc_id").alias("first_doc_id")).drop("passage"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that repeat an earlier document or place."""
    return repeated_passages(corpus_table(spark, folder, "documents"))
