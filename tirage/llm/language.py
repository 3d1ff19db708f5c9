"""Language identification by cross-parsing against suffix automata."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table

UNDETERMINED = "und"
DEAD, ROOT = 0, 1        # automaton states
PAD, GAP, UNKNOWN = 0, 1, 2  # symbols: after the end, anything but letters, letters not in the alphabet
ALPHABET = 96            # most symbols of a language: its own most frequent letters
BLOCK = 512              # symbols parsed in lockstep; a phrase never crosses a block
CODE_POINTS = 0x110000
SYMBOLS_AT_ONCE = 1 << 21


class CrossParser:
    """Counts how few phrases of each language's sample text a text can be cut into.

    A phrase is the longest match from the current place with any place of the
    sample, found by walking the sample's suffix automaton until no transition is
    left. Text close to the sample needs few, long phrases.
    """

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        alphabets = [_alphabet(samples[name]) for name in self.languages]
        letters = sorted(set().union(*alphabets))
        self.letters = _numbers(letters)
        # Symbol of every letter of any language in each language.
        self.symbols = np.full((len(alphabets), UNKNOWN + 1 + len(letters)), UNKNOWN, dtype=np.int32)
        self.symbols[:, :UNKNOWN] = PAD, GAP
        for row, alphabet in zip(self.symbols, alphabets, strict=True):
            row[self.letters[[ord(x) for x in alphabet]]] = np.arange(len(alphabet)) + UNKNOWN + 1
        # Every task holds the tables, so each is only as wide as its language's alphabet.
        self.tables = [_automaton([row[self._encode(x)] for x in samples[name]], len(alphabet) + UNKNOWN + 1)
                       for name, row, alphabet in zip(self.languages, self.symbols, alphabets, strict=True)]

    def _encode(self, text: str) -> np.ndarray:
        return self.letters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text (rows) and language (columns); every character is read."""
        counts = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        owners: list[int] = []
        blocks: list[np.ndarray] = []
        for i, text in enumerate(texts):
            codes = self._encode(text)
            for start in range(0, len(codes), BLOCK):
                owners.append(i)
                blocks.append(codes[start:start + BLOCK])
                if len(blocks) * BLOCK >= SYMBOLS_AT_ONCE:
                    np.add.at(counts, owners, self._parse(blocks))
                    owners, blocks = [], []
        if blocks:
            np.add.at(counts, owners, self._parse(blocks))
        return counts

    def _parse(self, blocks: list[np.ndarray]) -> np.ndarray:
        grid = np.full((len(blocks), BLOCK), PAD, dtype=np.int32)
        for i, block in enumerate(blocks):
            grid[i, :len(block)] = block
        steps = np.ascontiguousarray(grid.T)
        result = np.empty((len(blocks), len(self.languages)), dtype=np.int64)
        for column, table in enumerate(self.tables):
            flat, width = table.ravel(), table.shape[1]
            state = np.full(len(blocks), ROOT, dtype=np.int32)
            ended = np.ones(len(blocks), dtype=np.int32)
            restart = np.where(table[ROOT] == DEAD, ROOT, table[ROOT])
            for symbols in self.symbols[column].take(steps):
                after = flat.take(state * width + symbols)
                stuck = after == DEAD
                ended += stuck
                state = np.where(stuck, restart.take(symbols), after)
            result[:, column] = ended
        return result


def _alphabet(texts: list[str]) -> list[str]:
    """The most frequent letters of a language, in lower case."""
    counts = Counter(x for text in texts for x in text.lower() if x.isalpha())
    return sorted(counts, key=lambda c: (-counts[c], c))[:ALPHABET - UNKNOWN - 1]


def _numbers(letters: list[str]) -> np.ndarray:
    """Number of every code point: case is folded and all but letters are one gap."""
    numbers = np.full(CODE_POINTS, UNKNOWN, dtype=np.int32)
    for code in range(0x3100):
        if not chr(code).isalpha():
            numbers[code] = GAP
    for number, letter in enumerate(letters, UNKNOWN + 1):
        numbers[ord(letter)] = number
        if len(letter.upper()) == 1:
            numbers[ord(letter.upper())] = number
    return numbers


def _automaton(texts: list[np.ndarray], width: int) -> np.ndarray:
    """Suffix automaton of the texts as a table: state and one of ``width`` symbols to next state."""
    following = [[DEAD] * width, [DEAD] * width]
    link, length = [DEAD, DEAD], [0, 0]
    last = ROOT
    for text in texts:
        for symbol in [UNKNOWN, *text.tolist()]:
            new = len(following)
            following.append([DEAD] * width)
            length.append(length[last] + 1)
            link.append(ROOT)
            at = last
            while at != DEAD and following[at][symbol] == DEAD:
                following[at][symbol] = new
                at = link[at]
            if at != DEAD:
                target = following[at][symbol]
                if length[at] + 1 == length[target]:
                    link[new] = target
                else:
                    clone = len(following)
                    following.append(list(following[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at != DEAD and following[at][symbol] == target:
                        following[at][symbol] = clone
                        at = link[at]
                    link[target] = link[new] = clone
            last = new
    table = np.array(following, dtype=np.int32)
    table[:, UNKNOWN] = DEAD                   # it only separates the texts
    table[:, PAD] = np.arange(len(table))      # the end of a text changes nothing
    return table


def learn(labelled: DataFrame, texts_per_language: int = 64, chars_per_text: int = 400) -> CrossParser | None:
    """Fit a parser on a bounded sample of rows with ``doc_id``, ``text`` and ``lang``.

    The sample is the same on every run: per language the rows whose ``doc_id`` has
    the smallest hash, ``texts_per_language`` of them, with the first
    ``chars_per_text`` characters of each. The model is therefore as large as the
    number of languages, never as the corpus. None if there is no labelled text.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    ranked = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("h")).selectExpr(
        "doc_id", "lang", "row_number() OVER (PARTITION BY lang ORDER BY h, doc_id) AS n")
    chosen = [r.doc_id for r in ranked.where(F.col("n") <= texts_per_language).select("doc_id").distinct().collect()]
    rows = known.where(F.col("doc_id").isin(chosen)).select(
        "lang", "doc_id", F.substring("text", 1, chars_per_text).alias("text")).distinct().collect() if chosen else []
    samples: dict[str, list[str]] = {}
    for row in sorted(rows):
        samples.setdefault(row.lang, []).append(row.text)
    return CrossParser(samples) if samples else None


def identify(docs: DataFrame, parser: CrossParser | None) -> DataFrame:
    """``docs`` with a struct column ``language`` of ``name`` and ``score`` added.

    The language whose sample needs the fewest phrases for the whole text wins; of
    equal ones the first by name. ``score`` is the share of phrases that it saves
    against the runner-up (1 if only one language is known). Null texts and texts
    without a letter, or a missing parser, give ``und`` with score 0.
    """
    undetermined = F.struct(F.lit(UNDETERMINED).alias("name"), F.lit(0.0).alias("score"))
    if parser is None:
        return docs.withColumn("language", undetermined)

    @F.pandas_udf("name string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(parser.languages, dtype=object)
        for texts in batches:
            counts = parser.phrases([x or "" for x in texts])
            best = counts.argmin(axis=1)
            least = np.sort(counts, axis=1)
            score = 1 - least[:, 0] / least[:, 1] if len(names) > 1 else np.ones(len(texts))
            yield pd.DataFrame({"name": names[best], "score": score})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("language", judge("text")).withColumn(
        "language", F.when(has_letter, F.col("language")).otherwise(undetermined))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of learning: a fifth of them, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = corpus_table(spark, folder, "documents")
    parser = learn(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), parser).select(
        "doc_id", held_out().alias("held_out"), F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"))
