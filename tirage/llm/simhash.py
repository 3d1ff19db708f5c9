"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.components import connected_components
from tirage.llm.corpus import corpus_table
from tirage.session import materialize

BITS = 64
# Segments of a fingerprint, seen as a ring. More segments make the exactly equal
# part of a chain longer, hence the candidate groups smaller.
SEGMENTS = 16
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of the whole text; zero when it has no word.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Each
    run of ``shingle_words`` words counts as often as it occurs; a shorter text is
    one shingle. A bit is set when over half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(hashes, dtype=np.uint64, count=min(HASHES_AT_ONCE, total - start))
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs``."""
    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle_words) for x in texts], dtype="int64")

    return docs.select("doc_id", of_text("text").alias("fingerprint"))


def chain_keys(fingerprint: Column, max_distance: int) -> Column:
    """Keys of which two fingerprints within ``max_distance`` bits share at least one.

    Of the segments on the ring, some chain of consecutive ones keeps its
    cumulative difference within its share of the distance at every length. While
    that share is below one bit the segments are equal, so they serve as a key:
    the place where the chain starts and the bits of its equal part.
    """
    equal = -(-SEGMENTS // max_distance) - 1 if max_distance else SEGMENTS - 1
    width = BITS // SEGMENTS
    keys = []
    for start in range(SEGMENTS):
        turned = fingerprint if not start else F.shiftleft(fingerprint, start * width).bitwiseOR(
            F.shiftrightunsigned(fingerprint, BITS - start * width))
        bits = F.shiftrightunsigned(turned, BITS - equal * width)
        keys.append(F.xxhash64(F.lit(start), bits))
    return F.array(*keys)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Fingerprints at ``max_distance`` or fewer differing bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links. The distance
    must be even. Equal fingerprints are handled once. Chains prune those without
    a possible partner. For the rest, the full distance check is made without
    listing pairs: two fingerprints are within the distance exactly when some
    value lies within half of it from both, so each is sent to all values that
    near. All that meet at a value are linked, and there are at most as many as
    there are ways to flip the bits, whatever the size of a group of copies.

    Null and empty texts have fingerprint zero and are linked like any other; rows
    that repeat a ``doc_id`` each keep their row; other columns are ignored.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    marked = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))

    keys = distinct.select("fingerprint", F.explode(chain_keys(F.col("fingerprint"), max_distance)).alias("key"))
    shared = materialize(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    possible = keys.join(shared, "key").select("fingerprint").distinct()

    flips = [sum(1 << bit for bit in bits) for n in range(max_distance // 2 + 1)
             for bits in combinations(range(BITS), n)]
    signed = [flip - (1 << BITS if flip >> (BITS - 1) else 0) for flip in flips]
    near = possible.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    links = (near.groupBy("value").agg(F.collect_set("fingerprint").alias("met"))
             .where(F.size("met") > 1)
             .select(F.explode("met").alias("a"), F.array_min("met").alias("b")))

    roots = connected_components(links)
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    first = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    component = materialize(grouped.join(first, "root").select("fingerprint", "component_id"))
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(corpus_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
