"""Compression of vectors to short codes, with codebooks learnt on the cluster."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from tirage.llm.corpus import corpus_table
from tirage.session import remove_dir, work_dir

SCALE = 4096
CELLS_AT_ONCE = 1 << 17  # components of the vectors that one row of the working table holds
ROUNDING = 1e-6          # by which bounds are widened, since they are kept as 32-bit floats
# What is known of a part: its entry, a bound of the distance to it and one of that to any other
# entry, each with the round as of which it holds.
STATE = np.dtype([("code", "u1"), ("near", "f4"), ("near_round", "u1"), ("far", "f4"), ("far_round", "u1")])


class Codebooks:
    """The entries of all parts, now and after every round before."""

    def __init__(self, first: np.ndarray):
        self.history = [first]  # each: part, entry, component

    @property
    def last(self) -> np.ndarray:
        return self.history[-1]

    def replace(self, sums: np.ndarray, counts: np.ndarray) -> None:
        """Move every used entry to the mean of its vectors, rounded down."""
        means = sums // np.maximum(counts, 1)[..., None]
        self.history.append(np.where(counts[..., None] > 0, means, self.last))

    def digest(self) -> str:
        """SHA-256 of all components, by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.last.ravel().tolist())).encode()).hexdigest()


class Assigner:
    """Assigns the parts of vectors to their nearest entries, with bounds that save most distances.

    For every part there is an upper bound of the distance to its entry and a lower
    bound of that to any other one, each true as of some round. Since then it has changed
    by no more than the entry has moved, measured straight from there to here and not
    along all steps between. While the upper bound stays below the lower one, the part
    keeps its entry. Else the first distance is taken anew, and if that is not enough, all.
    """

    def __init__(self, books: Codebooks):
        self.round = len(books.history) - 1
        self.entries = books.last.astype(float)
        # By round, part and entry: how far it has moved since, and how far any other one at most.
        self.own = np.sqrt(((np.stack(books.history) - self.entries) ** 2).sum(axis=3))
        itself = np.eye(self.own.shape[2], dtype=bool)
        self.others = np.where(itself, 0, self.own[:, :, None, :]).max(axis=3)

    def assign(self, part: int, values: np.ndarray, state: np.ndarray) -> None:
        """Bring what is known of one part of some vectors up to date."""
        entries, codes = self.entries[part], state["code"]
        near = state["near"] + self.own[state["near_round"], part, codes]
        far = state["far"] - self.others[state["far_round"], part, codes]
        open_ = np.flatnonzero(near >= far)
        exact = np.sqrt(((values[open_] - entries[codes[open_]]) ** 2).sum(axis=1)) * (1 + ROUNDING)
        state["near"][open_], state["near_round"][open_] = exact, self.round
        open_ = open_[exact >= far[open_]]
        some, rows = values[open_], np.arange(len(open_))
        squares = (some ** 2).sum(axis=1)[:, None] - 2 * some @ entries.T + (entries ** 2).sum(axis=1)
        nearest = squares.argmin(axis=1)
        state["code"][open_] = nearest
        state["near"][open_] = np.sqrt(squares[rows, nearest]) * (1 + ROUNDING)
        squares[rows, nearest] = np.inf
        state["far"][open_], state["far_round"][open_] = np.sqrt(squares.min(axis=1)) * (1 - ROUNDING), self.round

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign all vectors; ``sums`` tells by how much this changes the sums and counts of the entries."""
        parts, size, width = self.entries.shape
        for block in _blocks(batches):
            values = np.frombuffer(block["vectors"][0].as_py(), dtype=np.int64).reshape(-1, parts, width).astype(float)
            new = not block["state"][0].is_valid
            # What has no entry yet is taken to be infinitely far from the first one.
            state = np.full((len(values), parts), np.array((0, np.inf, self.round, 0, self.round), STATE)) if new else (
                np.frombuffer(block["state"][0].as_py(), dtype=STATE).reshape(-1, parts).copy())
            former = state["code"].copy()
            sums = np.zeros((parts, size, width + 1))
            for part in range(parts):
                self.assign(part, values[:, part], state[:, part])
                changed = np.flatnonzero(new | (former[:, part] != state["code"][:, part]))
                own = np.column_stack([values[changed, part], np.ones(len(changed))])
                for entry in range(size):
                    sums[part, entry] = own[state["code"][changed, part] == entry].sum(axis=0)
                    if not new:
                        sums[part, entry] -= own[former[changed, part] == entry].sum(axis=0)
            yield pa.record_batch([block["rows"], block["vectors"], pa.array([state.tobytes()], pa.binary()),
                                   pa.array([sums.astype(np.int64).ravel()], pa.list_(pa.int64()))],
                                  ["rows", "vectors", "state", "sums"])

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows with their codes and exact squared distances."""
        parts, _, width = self.entries.shape
        for block in _blocks(batches):
            values = np.frombuffer(block["vectors"][0].as_py(), dtype=np.int64).reshape(-1, parts, width)
            codes = np.frombuffer(block["state"][0].as_py(), dtype=STATE).reshape(-1, parts)["code"]
            errors = ((values - self.entries[np.arange(parts), codes]) ** 2).sum(axis=(1, 2)).astype(np.int64)
            yield pa.record_batch([block["rows"].flatten(), pa.array([x.tobytes() for x in codes], pa.binary()),
                                   pa.array(errors)], ["row", "code", "error"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Some rows and their vectors, padded to ``size``, in each row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CELLS_AT_ONCE // size)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                some = batch.slice(start, step)
                lengths = np.diff(some["v"].offsets.to_numpy())
                values = np.zeros((len(some), size), dtype=np.int64)
                values[np.arange(size) < lengths[:, None]] = some["v"].flatten().to_numpy()
                rows = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some["row"])
                yield pa.record_batch([rows, pa.array([values.tobytes()], pa.binary()), pa.array([None], pa.binary())],
                                      ["rows", "vectors", "state"])

    rows = vectors.select(F.struct(*(c for c in vectors.columns if c != "v")).alias("row"), "v")
    return rows.mapInArrow(pack, StructType().add("rows", ArrayType(rows.schema["row"].dataType))
                           .add("vectors", BinaryType()).add("state", BinaryType()))


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, Codebooks]:
    """Short codes for the rows of ``vectors``, and the codebooks to read them with.

    ``vectors`` has ``vec_id``, ``v`` (whole numbers; distances are exact while their
    squares stay below 2**53) and any other columns. Vectors are cut into equal ``parts``;
    for each there is a codebook of up to 255 ``entries``, at first those of the smallest
    ``vec_id``. In every round all parts go to their nearest entry, of equal ones the
    first, and every entry moves to the mean of its parts. Then all are assigned once more.

    Returns the rows without ``v``, with ``code`` (one byte for each part) and ``error``
    (the squared distance); columns of these names are replaced. Repeated rows are kept
    and count each time. Shorter vectors are padded with zeros. Fewer rows than entries
    make a smaller codebook; an empty table has one without entries.

    What is known of every part is kept in a working table, so that later rounds take few
    distances. Each round writes it anew and is a point to go on from after a failure.
    """
    spark = vectors.sparkSession
    vectors = vectors.drop("code", "error")
    longest = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    width = -(-longest // parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).select("v").collect()
    padded = np.zeros((len(first), parts * width), dtype=np.int64)
    for i, row in enumerate(first):
        padded[i, :len(row.v)] = row.v
    books = Codebooks(padded.reshape(-1, parts, width).transpose(1, 0, 2))
    if not first:
        return vectors.drop("v").select("*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books

    folder = work_dir(spark, "codes")
    table = _packed(vectors, parts * width)
    schema = StructType(list(table.schema.fields)).add("sums", ArrayType(LongType()))
    totals = np.zeros((parts, len(first), width + 1), dtype=np.int64)
    for done in range(rounds + 1):
        table.mapInArrow(Assigner(books).run, schema).write.parquet(f"{folder}/{done}")
        written = spark.read.parquet(f"{folder}/{done}")
        table = written.drop("sums")
        if done:
            remove_dir(spark, f"{folder}/{done - 1}")
        if done < rounds:
            for place, change in written.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
                totals.flat[place] += change
            books.replace(totals[..., :-1], totals[..., -1])
    result = table.mapInArrow(Assigner(books).finish, StructType().add(
        "row", schema["rows"].dataType.elementType).add("code", BinaryType()).add("error", LongType()))
    return result.select("row.*", "code", "error"), books


def run_vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, with the error of all vectors of its label."""
    known = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = corpus_table(spark, folder, "embeddings").where(known).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))
    coded, books = compress(vectors)
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"))
