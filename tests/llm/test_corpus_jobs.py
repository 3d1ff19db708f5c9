"""Jobs over small stored tables, compared with plain Python over the same rows."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tirage.llm import codes, ranking, secret_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def save(spark, folder, **tables):
    """Store tables given as rows and a schema; returns the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_secret_counts_and_hash(spark, scratch):
    # All credentials are made up for the test.
    pick = random.Random(1)
    parts = ["token=abcdef1", "API_KEY: 'x1y2z3w4", "secret=ab", "AKIA" + "B2" * 8, "AKIAB2", "0f" * 12, "é日", "word", "\n", "passwd"]
    texts = [None, "", *(pick.choice(["", " "]).join(pick.choices(parts, k=9)) for _ in range(200))]
    patterns = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.I),
        "access": ("AKIA[A-Z0-9]+", 0, 20, 0), "hex": ("[0-9a-f]+", 0, 24, 0)}
    expected = []
    for i, text in enumerate(texts):
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                 for order, (kind, (pattern, group, least, flags)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text or "", flags | re.A) if len(m[group]) >= least]
        counts = Counter(order for _, order, _ in spans)
        listed = ",".join(x for _, _, x in sorted(spans))
        expected.append((i, counts[0], counts[1], counts[2], hashlib.sha256(listed.encode()).hexdigest()))
    folder = save(spark, scratch, documents=(list(enumerate(texts)), "doc_id long, text string"))
    found = secret_scan.run_secret_scan(spark, folder)
    assert sorted(tuple(r)[:5] for r in found.collect()) == expected
    assert dict(found.dtypes)["n_hex"] == "bigint"


def ranked(docs, items, k=20):
    bags = [(i, Counter(WORD.findall((t or "").translate(LOWER)))) for i, t in docs]
    bags = [(i, bag, bag.total()) for i, bag in bags if bag]
    total = sum(n for _, _, n in bags)
    holding = Counter(term for _, bag, _ in bags for term in bag)
    for item, text in items:
        wanted, scores = Counter(WORD.findall((text or "").translate(LOWER))), []
        for i, bag, n in bags:
            m = 75 + 25 * n * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holding[w] + 1)))
                        * (10 ** 9 * bag[w] // (1000 * bag[w] + 12 * m)) * n for w, n in wanted.items() if w in bag)
            scores += [(-score, i)] * (score > 0)
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


def test_ranked_search_with_copies_and_ties(spark, scratch, monkeypatch):
    pick = random.Random(2)
    words = ["Ship", "sea", "İstanbul", "é", "42", "keeper", "LIGHT", "rock", "x", "日本"]
    texts = [" - ".join(pick.choices(words, k=pick.randrange(1, 9))) for _ in range(150)]
    # Reordered copies, more of them than the best documents listed, with falling ids.
    docs = [(1000 - i, t) for i, t in enumerate([None, "", "...", *texts, *["keeper Rock x"] * 30, *["x rock KEEPER"] * 30])]
    docs += [(7, "sea " * 300), (7, "sea"), (8, "a" * 100)]
    items = [(1, "keeper of the rock"), (2, "Sea, sea: SHIP"), (3, None), (4, ""), (5, "nothing known"), (6, "x é 日本 42")]
    folder = save(spark, scratch, documents=(docs, "doc_id long, text string"), benchmark=(items, "item_id long, text string"))
    monkeypatch.setattr(ranking, "SLICE_BYTES", 16)
    expected = sorted(ranked(docs, items))
    assert sorted(map(tuple, ranking.run_ranked_search(spark, folder).collect())) == expected
    monkeypatch.setattr(ranking, "BLOCK_CHARS", 20)
    assert sorted(map(tuple, ranking.run_ranked_search(spark, folder).collect())) == expected


def test_ranked_search_of_nothing(spark):
    docs = spark.createDataFrame([(None, "sea"), (1, "sea")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "sea"), (1, "ant"), (None, "sea")], "item_id long, text string")
    assert [r.doc_id for r in ranking.rank_documents(docs, items).collect()] == [1]
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0
    assert ranking.rank_documents(docs.limit(0), items).count() == 0


def compressed(rows, parts=8, entries=16, rounds=6):
    """Code and error of each vector, and the codebooks, all distances taken every time."""
    vectors = [[math.floor(4096 * x) for x in v] for _, v, _ in sorted(rows, key=lambda r: r[:2])]
    width = len(vectors[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[cut[i][p] for i in range(min(entries, len(cut)))] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            chosen = [nearest(v[p], p)[1] for v in cut]
            for e in range(len(books[p])):
                members = [v[p] for v, c in zip(cut, chosen, strict=True) if c == e]
                if members:
                    books[p][e] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = [[nearest(v[p], p) for p in range(parts)] for v in cut]
    listed = ",".join(str(x) for book in books for e in book for x in e)
    return [(bytes(i for _, i in v).hex(), sum(d for d, _ in v)) for v in found], hashlib.sha256(listed.encode()).hexdigest()


@pytest.mark.parametrize("count", [5, 300])
def test_vector_codes_equal_plain_rounds(spark, scratch, monkeypatch, count):
    pick = random.Random(count)
    rows = [(i, [pick.choice([-1, 1]) * pick.randrange(40) / 64 for _ in range(16)], pick.choice([1, 2, None]))
            for i in range(count)]
    rows += [(count + i, rows[0][1], 3) for i in range(60)]  # copies
    odd = [(900, None, 1), (901, [None] * 16, 1), (902, [math.nan] * 16, 1), (903, [math.inf] * 16, 2)]
    folder = save(spark, scratch, embeddings=(rows + odd, "vec_id long, embedding array<float>, label int"))
    monkeypatch.setattr(codes, "CELLS_AT_ONCE", 640)
    expected, digest = compressed(rows)
    by_label = Counter()
    for (_, _, label), (_, error) in zip(rows, expected, strict=True):
        by_label[label] += error
    assert sorted(map(tuple, codes.run_vector_compression(spark, folder).collect())) == [
        (i, code, error, by_label[label], digest) for (i, _, label), (code, error) in zip(rows, expected, strict=True)]


def test_vector_codes_of_odd_tables(spark):
    table = spark.createDataFrame([(1, [5, 5, 5], "a"), (1, [5, 5, 5], "a"), (None, [], "b")], "vec_id long, v array<long>, code string")
    found, books = codes.compress(table, parts=2, entries=4)
    assert sorted(r.error for r in found.collect()) == [0, 0, 0] and books.last.shape == (2, 3, 2)
    assert found.columns == ["vec_id", "code", "error"]
    assert codes.compress(table.limit(0))[0].count() == 0
