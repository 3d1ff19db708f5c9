"""Benchmark items quoted in documents, also as paraphrases, found by latent semantic search.

The items are cut into passages. A randomised singular value decomposition of their
TF-IDF matrix gives every word a place in a space of few dimensions, where a stretch of
a document lies near the passages it resembles. Stretches and passages with a high
cosine are candidates; what they share is then checked word by word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table

WINDOW = 16       # words of a document compared at once in the search
HALF = WINDOW // 2  # windows overlap by half
GAP = 2 * WINDOW  # unknown words between documents, so that no window has words of two
PASSAGE = 32      # words of an item compared at once; passages overlap by half
OVERLAP = 0.7     # of an item's words found in order
ANSWER = 0.5      # of its answer's words
SHARED = 7        # words that some window has of an item, however its changed words lie; fewer if it is so short
COSINE = 0.5      # between a window and a passage that are looked at word by word
DIMENSIONS = 256  # of the latent space
SPARE = 16        # dimensions more while the space is sought
ROUNDS = 2        # of power iteration
ITEM_CHARS = 1 << 22  # about so many characters of items are sought in one pass over the documents
WORDS_AT_ONCE = 1 << 19
TERMS_AT_ONCE = 1 << 14
COSINES_AT_ONCE = 1 << 20
BAND = 1024       # words whose sums travel in one row
NO_WORD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").translate(NO_WORD).split()


@dataclass
class Item:
    """A benchmark text as word numbers, and its answer: the last sentence."""
    item_id: int
    words: list[int]
    answer: list[int]

    def passages(self) -> list[list[int]]:
        """Stretches of the item such that each WINDOW words in a row lie in one of them."""
        step = PASSAGE // 2
        return [self.words[i:i + PASSAGE] for i in range(0, max(1, len(self.words) - step), step)]


class Benchmark:
    """Some items and the numbers of their words, from 1 by falling frequency; 0 is any other word."""

    def __init__(self, rows: list):
        frequent = Counter(w for _, text in rows for w in _words(text))
        self.numbers = {w: i for i, (w, _) in enumerate(sorted(frequent.items(), key=lambda x: (-x[1], x[0])), 1)}
        self.items = [item for item in (self.item(*row) for row in rows) if item.words]
        self.size = len(self.numbers) + 1
        # Every word of every item as one number: the item's position times the size, and the word.
        self.item_words = np.array(sorted({i * self.size + w for i, item in enumerate(self.items) for w in item.words}))

    def item(self, item_id: int, text: str) -> Item:
        answer = SENTENCE_END.split(text.strip())[-1]
        return Item(item_id, [self.numbers[w] for w in _words(text)], [self.numbers[w] for w in _words(answer)])

    def read(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """Ids of some documents, the numbers of all their words in a row, and where each begins.

        Unknown words stand between documents.
        """
        gap = np.zeros(GAP, dtype=np.int32)
        for batch in batches:
            ids, parts, starts, size = [], [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = _words(text)
                ids.append(doc_id)
                starts.append(size)
                parts += [np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words)), gap]
                size += len(words) + GAP
                if size >= WORDS_AT_ONCE:
                    yield ids, np.concatenate(parts), np.array(starts)
                    ids, parts, starts, size = [], [], [], 0
            if ids:
                yield ids, np.concatenate(parts), np.array(starts)


def _in_parts(passages: list[list[int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of some passages in a row, and where each passage begins."""
    words, starts = [], []
    for passage in passages:
        starts.append(len(words))
        words += passage
        if len(words) >= TERMS_AT_ONCE:
            yield np.array(words), np.array(starts)
            words, starts = [], []
    if words:
        yield np.array(words), np.array(starts)


class LatentSpace:
    """Places of words and passages; cosines between them compare texts by their meaning.

    A text's TF-IDF vector times the leading singular vectors is the sum of its words'
    ``places``.
    """

    def __init__(self, items: DataFrame, known: Benchmark):
        """Decompose the TF-IDF matrix of the items' passages, which stay where Spark has them."""
        self.passages = [p for item in known.items for p in item.passages()]
        self.item_of = np.array([i for i, item in enumerate(known.items) for _ in item.passages()])
        held = np.bincount([w for p in self.passages for w in set(p)], minlength=known.size)
        # Squared, so that the words of everyday sentences do not fill the leading dimensions.
        self.idf = np.log((len(self.passages) + 1) / (held + 0.5)).astype(np.float32) ** 2
        self.idf[0] = 0
        wanted = min(DIMENSIONS + SPARE, known.size, len(self.passages))
        basis = np.random.default_rng(0).standard_normal((known.size, wanted)).astype(np.float32)
        for _ in range(ROUNDS):
            basis = np.linalg.qr(self._times_passages(items, known, basis))[0]
        strengths, turn = np.linalg.eigh(basis.T @ self._times_passages(items, known, basis))
        lead = np.argsort(-strengths)[:DIMENSIONS]
        lead = lead[strengths[lead] > 1e-5 * strengths.max()]
        self.places = np.ascontiguousarray(basis @ turn[:, lead] * self.idf[:, None], dtype=np.float32)
        self.aims = np.concatenate([_unit(np.add.reduceat(self.places[words], starts))
                                    for words, starts in _in_parts(self.passages)])

    def _times_passages(self, items: DataFrame, known: Benchmark, basis: np.ndarray) -> np.ndarray:
        """The product of the passages' matrix, turned over, itself and ``basis``, summed up over all tasks."""
        idf, width = self.idf, basis.shape[1]

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(basis)
            for batch in batches:
                found = [known.item(*row) for row in batch.itertuples(index=False)]
                for words, starts in _in_parts([p for item in found if item.words for p in item.passages()]):
                    sizes = np.diff(np.append(starts, len(words)))
                    weights = idf[words]
                    lengths = np.sqrt(np.add.reduceat(weights ** 2, starts)).clip(1e-6)
                    weights = (weights / np.repeat(lengths, sizes))[:, None]
                    products = np.add.reduceat(basis[words] * weights, starts)
                    rows = np.repeat(products, sizes, axis=0) * weights
                    order = np.argsort(words, kind="stable")
                    firsts = np.flatnonzero(np.diff(words[order], prepend=-1))
                    total[words[order][firsts]] += np.add.reduceat(rows[order], firsts)
            bands = range(0, len(total), BAND)
            yield pd.DataFrame({"band": bands, "sums": [total[i:i + BAND].tobytes() for i in bands]})

        def add(parts: pd.DataFrame) -> pd.DataFrame:
            total = reduce(np.add, (np.frombuffer(x, np.float32) for x in parts["sums"]))
            return pd.DataFrame({"band": parts["band"][:1], "sums": [total.tobytes()]})

        schema = "band int, sums binary"
        bands = items.mapInPandas(multiply, schema).groupBy("band").applyInPandas(add, schema).collect()
        if not bands:
            return np.zeros_like(basis)
        return np.frombuffer(b"".join(bytes(x.sums) for x in sorted(bands)), np.float32).reshape(-1, width)


def _among(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """1 for each wanted number that the sorted known ones hold, else 0."""
    return (known[np.searchsorted(known, wanted).clip(max=len(known) - 1)] == wanted).astype(np.uint8)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(1e-6)


def common_words(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has a bit for each place of a word."""
    row = full = (1 << size) - 1
    for word in words:
        if here := row & masks.get(word, 0):
            row = (row + here | row - here) & full
    return size - row.bit_count()


def _masks(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for i, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def candidates(words: np.ndarray, known: Benchmark, space: LatentSpace) -> np.ndarray:
    """Pairs of an item's position and a window's start, in order, with a high cosine and enough words in common."""
    least = np.array([min(SHARED, int(np.ceil(OVERLAP * len(x.words)))) for x in known.items])
    halves = words[:len(words) // HALF * HALF].reshape(-1, HALF)
    filled = np.count_nonzero(halves, axis=1)
    windows = np.flatnonzero(filled[:-1] + filled[1:] >= least.min())
    at_once = max(1, COSINES_AT_ONCE // max(space.aims.shape))
    found = [np.empty((0, 2), dtype=np.int64)]
    for i in range(0, len(windows), at_once):
        some = windows[i:i + at_once]
        used = np.union1d(some, some + 1)
        places = sum(space.places[halves[used, j]] for j in range(HALF))
        first = np.searchsorted(used, some)
        window, passage = np.nonzero(_unit(places[first] + places[first + 1]) @ space.aims.T >= COSINE)
        item, start = space.item_of[passage], some[window] * HALF
        shared = sum(_among(known.item_words, item * known.size + words[start + j]) for j in range(WINDOW))
        found.append(np.stack([item, start], axis=1)[shared >= least[item]])
    return np.unique(np.concatenate(found), axis=0)


def _search(docs: DataFrame, items: DataFrame, known: Benchmark) -> DataFrame:
    """Items found in documents, one row for each place."""
    space = LatentSpace(items, known)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        masks = [(_masks(x.words), _masks(x.answer)) for x in known.items]
        for ids, words, starts in known.read(batches):
            rows = []
            done, until = -1, -1
            for number, place in candidates(words, known, space).tolist():
                item = known.items[number]
                if number == done and place < until:
                    continue
                done, until = number, place + WINDOW
                # A window that begins in the gap belongs to the document after it.
                doc = int(np.searchsorted(starts, place + WINDOW - 1, side="right")) - 1
                begin = max(int(starts[doc]), place - 2 * len(item.words))
                end = int(starts[doc + 1]) if doc + 1 < len(starts) else len(words)
                around = words[begin:min(end, place + 2 * WINDOW + 2 * len(item.words))].tolist()
                share = common_words(masks[number][0], len(item.words), around) / len(item.words)
                if share >= OVERLAP and common_words(
                        masks[number][1], len(item.answer), around) >= ANSWER * len(item.answer):
                    rows.append((ids[doc], item.item_id, share, max(0, place - int(starts[doc]))))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "overlap", "word"])

    return docs.mapInPandas(search, "doc_id long, item_id long, overlap double, word int")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain, also with words changed, added or left out.

    Returns ``doc_id``, ``item_id``, ``overlap`` (the share of the item's words found
    in order) and ``word`` (about where, from 0), one row for each pair. Stretches of
    documents that lie near a passage of an item in the latent space are looked at word
    by word: the item counts if enough of its words, and of its last sentence, which
    holds the answer, stand there in order.

    The items are held in the memory of every task; where they are too many for that,
    the documents are read once for each part of them. Null and empty texts on either
    side match nothing; of rows that repeat an id the best match counts; other columns
    are ignored.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    parts = (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // ITEM_CHARS + 1
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, overlap double, word int")
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        known = Benchmark(sorted(some.collect()))
        if known.items:
            found = found.union(_search(texts, some, known))
    return found.groupBy("doc_id", "item_id").agg(
        F.max("overlap").alias("overlap"), F.max_by("word", F.struct("overlap", -F.col("word"))).alias("word"))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
