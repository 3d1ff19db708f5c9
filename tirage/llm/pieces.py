"""SentencePiece encoding and decoding by suffix-array matching."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tirage.llm.corpus import corpus_table

SPACE = "▁"         # stands for a blank in pieces
FIRST_BYTE = 0xF0000     # private code points that stand for single bytes
CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BYTES_AT_ONCE = 1 << 20
MOST_CHUNKS = 1 << 18  # encoded ones that are remembered
START, UNREACHED = -1, -2
MOST_PAIRS = 1 << 20   # judged ones that are remembered
RECENT_PAIRS = 1 << 21


def _sorted_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``codes`` in the order of what follows them, compared over ``depth`` symbols at least."""
    present = np.zeros(int(codes.max()) + 1, dtype=np.int64)
    present[codes] = 1
    ranks = (np.cumsum(present) - 1)[codes]
    width, most = 1, int(present.sum())
    while True:
        # As many ranks side by side as one number holds, then ranks of these numbers.
        joined, key, base = 1, ranks + 1, most + 1
        size = base
        while size * base < 1 << 62 and joined * width < depth:
            ahead = np.zeros(len(ranks), dtype=np.int64)
            ahead[:max(0, len(ranks) - joined * width)] = ranks[joined * width:] + 1
            key = key * base + ahead
            joined, size = joined + 1, size * base
        order = np.argsort(key)
        width *= joined
        if width >= depth:
            return order
        new = np.concatenate([[0], np.diff(key[order]) != 0])
        ranks = np.empty(len(order), dtype=np.int64)
        ranks[order] = np.cumsum(new)
        most = int(ranks.max()) + 1


class PieceEncoder:
    """Encodes texts with the byte-pair pieces of a SentencePiece model.

    A batch is cut into words with the blanks before them, which no piece spans,
    and each new one is encoded once. Their concatenation gets a suffix array,
    in which every piece is found as a range of occurrences. The occurrences are
    edges between places of the text. Going through them by position, a piece ends
    the encoding up to its end exactly when the pair it forms with the piece before
    it would be encoded as these two, so every place keeps one last piece.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.texts = np.array(names, dtype=object)
        self.bytes = np.full(len(names), -1, dtype=np.int32)
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.bytes[i] = int(name[3:5], 16)
                self.texts[i] = chr(FIRST_BYTE + self.bytes[i])
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.texts[i] = ""
        if (self.bytes >= 0).sum() != 256:
            raise ValueError("the model must have a piece for every byte")
        if any(SPACE in x.lstrip(SPACE) for x in self.texts):
            raise ValueError("pieces must not span words")
        self.plain = np.array([chr(b) if 0 <= b < 128 else x.replace(SPACE, " ")
                               for x, b in zip(self.texts, self.bytes.tolist(), strict=True)], dtype=object)
        self.ids = {x: i for i, x in enumerate(self.texts) if x}
        self.scores = {x: model.get_score(i) for x, i in self.ids.items()}
        self.lengths = np.array([len(x) for x in self.texts], dtype=np.int32)
        known = "".join(re.escape(x) for x in self.ids if len(x) == 1 and ord(x) < FIRST_BYTE)
        self.unknown = f"[^{known}]"
        self._forget()
        self.fits: dict[int, bool] = {}
        self.recent = self.recent_fit = None  # made where they are used, so that they don't travel to the tasks

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text; null for a null text."""
        parts = list(self.encode_slices(texts))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def encode_slices(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The same in slices, so that only a part has to be held at once."""
        start, size = 0, 0
        for end, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist(), 1):
            size += length
            if size >= BYTES_AT_ONCE or end == len(texts):
                yield self._encode(texts[start:end].to_pylist())
                start, size = end, 0

    def _encode(self, texts: list[str | None]) -> pa.Array:
        if len(self.chunks) > MOST_CHUNKS:
            self._forget()
        if len(self.fits) > MOST_PAIRS:
            self.fits = {}
        order, ends = [np.zeros(0, dtype=np.int64)], np.zeros(len(texts) + 1, dtype=np.int64)
        chunks, old = self.chunks, len(self.chunks)
        for i, text in enumerate(texts):
            if text:
                order.append(np.array([chunks.setdefault(x, len(chunks))
                                       for x in CHUNKS.findall(SPACE + text.replace(" ", SPACE))]))
            ends[i + 1] = ends[i] + (len(order[-1]) if text else 0)
        if len(chunks) > old:
            pieces, first = self._encode_chunks(list(islice(chunks, old, None)))
            self.first = np.concatenate([self.first, first[1:] + self.first[-1]])
            self.pieces = np.concatenate([self.pieces, pieces])
        sequence = np.concatenate(order)
        counts = np.diff(self.first)[sequence]
        after = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(self.first[sequence] - after[:-1], counts) + np.arange(after[-1])
        return pa.ListArray.from_arrays(pa.array(after[ends].astype(np.int32)), pa.array(self.pieces[places]),
                                        mask=pa.array([x is None for x in texts]))

    def _forget(self) -> None:
        """Start with no encoded chunk."""
        self.chunks: dict[str, int] = {}
        self.first, self.pieces = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all chunks in one array, and where each chunk's begin."""
        joined = "\0".join(chunks)
        # A chunk's own NUL must not look like the end of a chunk.
        if joined.count("\0") >= len(chunks):
            joined = "\0".join(x.replace("\0", chr(FIRST_BYTE)) for x in chunks)
        keep = re.compile(self.unknown.replace("[^", "[^\0" + chr(FIRST_BYTE)))
        joined = keep.sub(lambda m: "".join(chr(FIRST_BYTE + b) for b in m[0].encode("utf-8", "surrogatepass")), joined)
        codes = np.frombuffer((joined + "\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        stops = np.flatnonzero(codes == 0)
        starts = np.concatenate([[0], stops[:-1] + 1])
        begins, pieces = self._edges(codes)
        last = self._relax(codes, starts, begins, pieces)

        chunk, at = np.arange(len(chunks)), stops.copy()
        found, owner = [], []
        while len(chunk):
            found.append(last[at])
            owner.append(chunk)
            at = at - self.lengths[found[-1]]
            going = at > starts[chunk]
            chunk, at = chunk[going], at[going]
        owners, ids = np.concatenate(owner)[::-1], np.concatenate(found)[::-1]
        by_chunk = np.argsort(owners, kind="stable")
        first = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(chunks)))])
        return ids[by_chunk].astype(np.int32), first

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every piece: where it begins, and the piece."""
        longest = int(self.lengths.max())
        suffixes = _sorted_suffixes(codes, longest)

        ids = np.flatnonzero(self.lengths)
        low, high = np.zeros(len(ids), dtype=np.int64), np.full(len(ids), len(codes), dtype=np.int64)
        padded = np.concatenate([codes, np.zeros(longest, dtype=np.int64)])
        for depth in range(longest):
            live = np.flatnonzero((self.lengths[ids] > depth) & (low < high))
            if not len(live):
                break
            wanted = np.array([ord(self.texts[i][depth]) for i in ids[live]])
            bounds = [self._bisect(padded, suffixes, depth, low[live], high[live], wanted + more) for more in (0, 1)]
            low[live], high[live] = bounds
        counts = np.maximum(high - low, 0)
        before = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(low - before[:-1], counts) + np.arange(before[-1])
        return suffixes[places], np.repeat(ids, counts)

    @staticmethod
    def _bisect(codes, suffixes, depth, low, high, wanted) -> np.ndarray:
        """First place in each range whose suffix has at least the wanted symbol at the depth."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = codes[suffixes[np.minimum(middle, len(suffixes) - 1)] + depth] < wanted
            low = np.where(open_ & less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low

    def _relax(self, codes, starts, begins, pieces) -> np.ndarray:
        """The last piece of the encoding up to every place."""
        last = np.full(len(codes), UNREACHED, dtype=np.int64)
        last[starts] = START
        ends = begins + self.lengths[pieces]
        origin = np.repeat(starts, np.diff(np.append(starts, len(codes))))
        steps = ends - origin[begins]
        order = np.argsort(steps, kind="stable")
        begins, ends, pieces = begins[order], ends[order], pieces[order]
        for some in np.split(np.arange(len(order)), np.flatnonzero(np.diff(steps[order])) + 1):
            some = some[last[begins[some]] != UNREACHED]
            fit = self._fit_all((last[begins[some]] + 1) * len(self.texts) + pieces[some])
            last[ends[some[fit]]] = pieces[some[fit]]
        return last

    def _fit_all(self, pairs: np.ndarray) -> np.ndarray:
        if self.recent is None:
            # The pairs seen last, by a part of their number, so that most need no look-up one by one.
            self.recent = np.full(RECENT_PAIRS, -1, dtype=np.int64)
            self.recent_fit = np.zeros(RECENT_PAIRS, dtype=bool)
        slots = (pairs * 0x9E3779B1 >> 12) % RECENT_PAIRS
        new = np.flatnonzero(self.recent[slots] != pairs)
        fit = self.recent_fit[slots]
        if len(new):
            distinct, which = np.unique(pairs[new], return_inverse=True)
            fit[new] = np.array([self._fit(x) for x in distinct.tolist()], dtype=bool)[which]
            self.recent[slots[new]] = pairs[new]
            self.recent_fit[slots[new]] = fit[new]
        return fit

    def _fit(self, pair: int) -> bool:
        """Whether the text of two neighbouring pieces is encoded as these two."""
        if pair not in self.fits:
            before, piece = divmod(pair, len(self.texts))
            pieces = [self.texts[piece]] if before == 0 else [self.texts[before - 1], self.texts[piece]]
            self.fits[pair] = self._merge("".join(pieces)) == pieces
        return self.fits[pair]

    def _merge(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: the best-scored merge first, then the leftmost."""
        parts = list(text)
        while True:
            options = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                       if a + b in self.scores]
            if not options:
                return parts
            _, i = min(options)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def decode_all(self, pieces: pa.Array) -> pa.Array:
        """The text of each list of piece ids; null for a null list."""
        ids, ends = pieces.values.to_numpy(zero_copy_only=False), pieces.offsets.to_numpy()
        return pa.array([self.decode(ids[a:b]) if known else None for a, b, known in zip(
            ends, ends[1:], pieces.is_valid().to_pylist())], pa.string())

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank put before it."""
        text = "".join(self.plain[ids].tolist())
        if (self.bytes[ids] > 127).any():
            text = re.sub(f"[{chr(FIRST_BYTE)}-{chr(FIRST_BYTE + 255)}]+", lambda m: bytes(
                ord(x) - FIRST_BYTE for x in m[0]).decode("utf-8", "replace"), text)
        return text[1:] if text.startswith(" ") else text


def encode_texts(docs: DataFrame, encoder: PieceEncoder) -> DataFrame:
    """``docs`` with ``pieces`` added: the piece ids of the whole ``text``.

    Ids are those the model's own library gives. A null text has null pieces, an
    empty one none. A column named ``pieces`` is replaced, other columns and
    repeated rows are kept.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts)

    # Else Spark would repeat the encoding inside every later expression that uses the column.
    return docs.withColumn("pieces", encode.asNondeterministic()("text"))


def decode_pieces(encoded: DataFrame, encoder: PieceEncoder) -> DataFrame:
    """``encoded`` with ``decoded`` added: the text of ``pieces``.

    It equals the encoded text, except that U+2581 comes back as a blank.
    """
    @F.arrow_udf("string")
    def decode(pieces: pa.Array) -> pa.Array:
        return encoder.decode_all(pieces)

    return encoded.withColumn("decoded", decode("pieces"))


def encode_and_decode(docs: DataFrame, encoder: PieceEncoder) -> DataFrame:
    """``docs`` with ``pieces`` and ``decoded`` in place of ``text``, both made in one pass.

    The same as ``decode_pieces`` after ``encode_texts``, with half as many workers and
    only a slice of the rows in their memory.
    """
    kept = [c for c in docs.columns if c not in ("text", "pieces", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for pieces in encoder.encode_slices(batch["text"]):
                some = batch.slice(start, len(pieces))
                start += len(pieces)
                yield pa.record_batch([*(some[c] for c in kept), pieces, encoder.decode_all(pieces)],
                                      [*kept, "pieces", "decoded"])

    schema = StructType([docs.schema[c] for c in kept]).add("pieces", ArrayType(IntegerType())).add("decoded", StringType())
    return docs.select(*kept, "text").mapInArrow(run, schema)


def default_model() -> str:
    """The byte-pair model in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    encoder = PieceEncoder(default_model())
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs, encoder)
