"""Corpus operators against brute force, exact round trips and held-out accuracy."""

import os
import random
import re

import pytest

from tirage.llm import (decontamination, language, licenses, pieces, secret_scan, sentence_spans, simhash, suffixes,
                        topk, urls)
from tirage.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, hash long, key string"
WORDS = ["alder", "birch", "cedar", "dogwood", "elm", "fir", "gum", "hazel", "ivy", "juniper", "larch", "maple"]


def docs(spark, texts, lang=None):
    """A table with the given texts and two columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, words):
    """Made-up sentences of six words."""
    pick = random.Random(seed)
    parts = [f"{pick.choice(WORDS)}{pick.randrange(99)}" for _ in range(words)]
    return " ".join(w + "." * (i % 6 == 5) for i, w in enumerate(parts))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (3, 2)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_equal_brute_force(spark):
    base = prose(1, 400)
    texts = [None, "", "one", base, base, base + " tail", prose(2, 300), *(
        base.replace(w, "oak", 1) for w in base.split()[:30])]
    rows = simhash.near_duplicates(docs(spark, texts)).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints == {i: simhash.simhash(t) for i, t in enumerate(texts)} and prints[0] == prints[1] == 0
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_language_held_out_accuracy_and_undetermined(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = language.run_language_identification(spark, os.path.join(data_dir, "sf0.01"))
    held = found.where("held_out").join(table, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.98 * held.count()
    parser = language.learn(docs(spark, ["the quick fox", None], "en"))
    odd = language.identify(docs(spark, [None, "", "12 ?!", "the fox"]), parser).select("language.*").collect()
    assert [r.name for r in odd] == ["und"] * 3 + ["en"] and odd[0].score == 0
    assert language.learn(docs(spark, [None])) is None


def test_a_language_model_is_as_wide_as_its_alphabet():
    parser = language.CrossParser({"x": ["abc cab"], "y": ["defgh, gh"]})
    symbols = language.UNKNOWN + 1
    assert [t.shape[1] - symbols for t in parser.tables] == [3, 5]


def test_languages_with_many_letters(spark):
    # Two made-up languages with 400 letters each.
    pick = random.Random(5)
    letters = {"x": [chr(0x4E00 + i) for i in range(400)], "y": [chr(0x5E00 + i) for i in range(400)]}
    texts = [(lang, "".join(pick.choices(letters[lang], range(400, 0, -1), k=40))) for lang in "xy" for _ in range(150)]
    parser = language.CrossParser({lang: [t for x, t in texts[::3] if x == lang] for lang in "xy"})
    table = spark.createDataFrame(texts, "lang string, text string")
    assert language.identify(table, parser).where("lang <> language.name").count() == 0


def test_licenses_by_place_and_wording(spark):
    found = licenses.scan_licenses(docs(spark, [
        None, "", "MIT  License, cc-by; Apache\nLicense", "mit licenses",
        "Permission is hereby granted, free of charge, to every person obtaining a copy of this software and"
        " associated documentation files"])).orderBy("doc_id").collect()
    places = [sorted((x.label, x.start) for x in r.found if x.base) for r in found]
    assert places == [[], [], [("apache", 4), ("cc-by", 2), ("mit", 0)], [], []]
    assert [x.label for x in found[4].found] == ["mit"] and found[4].found[0].share < 1
    assert [r.n_words for r in found][:3] == [0, 0, 6]


def test_license_wording_without_its_rarest_words(spark):
    template = next(t for t in licenses.WORDINGS if t.label == "mpl")
    others = ["source", "code form license terms this is subject to the of"] * 20
    changed = template.text.replace("form", "file").replace("terms", "rules")
    found = licenses.scan_licenses(docs(spark, [changed, *others])).where("doc_id = 0").first().found
    assert [x.label for x in found] == ["mpl"] and licenses.MATCH <= found[0].share < 1


def test_url_rules_and_listed_pages(spark):
    seen = ["http://a.example.org/es/1", "http://example.org/en/12", "https://EXAMPLE.org/en/2", "http://notexample.org",
            "http://x.com/de/1?q", "http://www.spam.net/a/?x=1", "http://www.spam.net/b", None, "nothing", None]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(seen)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    listed = spark.createDataFrame([("https://spam.net/a",), (None,)], "url string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules, listed).collect()}
    assert found == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("org/", "allow"),
                     3: (None, "allow"), 4: ("com/de/", "block"), 5: (None, "block"), 6: (None, "allow"),
                     7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow")}


def test_secrets_spans_and_redaction(spark):
    # All credentials here are made up for the test.
    texts = [None, "", "é token = token: abcdefgh", 'Password: "hunter22" and AKIA' + "A1" * 8, "f" * 24 + " " + "e" * 23,
             "ghp_" + "a1" * 18]
    table = secret_scan.find_secrets(docs(spark, texts))
    spans = {r.doc_id: [(secret_scan.RULES[x["order"]].kind, texts[r.doc_id][x["start"]:x["end"]]) for x in r.secrets]
             for r in table.collect()}
    assert spans[0] == spans[1] == spans[2] == []
    assert spans[3] == [("assign", 'Password: "hunter22'), ("access", "AKIA" + "A1" * 8)]
    assert spans[4] == [("hex", "f" * 24)] and ("github", texts[5]) in spans[5]
    clean = {r.doc_id: r.text for r in secret_scan.redact(table).collect()}
    assert clean[3] == '[assign]" and [access]' and clean[2] == texts[2] and clean[0] is None
    assert secret_scan.trigram_query("[0-9a-f]+") == []


def test_secrets_in_a_row_without_an_id(spark):
    # The credential is made up for the test.
    table = spark.createDataFrame([(None, "AKIA" + "A1" * 8), (1, "nothing")], "doc_id long, text string")
    clean = secret_scan.redact(secret_scan.find_secrets(table)).collect()
    assert {r.doc_id: r.text for r in clean} == {None: "[access]", 1: "nothing"}


def test_pieces_equal_the_library_and_decode_exactly(spark):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    pick = random.Random(3)
    parts = ["the", "ing", " ", "  ", "\n", "é", "日本", "\0", "🙂", "==", "00", "xyz", "\U000f0003"]
    texts = [None, "", " " * 40, "a" * 500, *("".join(pick.choices(parts, k=30)) for _ in range(300))]
    encoder = pieces.PieceEncoder(pieces.default_model())
    rows = pieces.decode_pieces(pieces.encode_texts(docs(spark, texts), encoder), encoder).collect()
    for row in rows:
        assert row.pieces == (None if row.text is None else library.encode(row.text))
        assert row.decoded == row.text
    both = pieces.encode_and_decode(docs(spark, texts), encoder).collect()
    assert {r.doc_id: (r.pieces, r.decoded) for r in both} == {r.doc_id: (r.pieces, r.decoded) for r in rows}


def test_repeated_passages_and_sentences(spark):
    passage = prose(5, 70)
    texts = [prose(6, 80), f"{prose(7, 30)} {passage} {prose(8, 30)}", None, "", f"{prose(9, 41)} {passage} {prose(10, 9)}",
             " ".join(passage.split()[:40]), passage]
    found = suffixes.repeated_passages(docs(spark, texts)).collect()
    assert sorted((r.doc_id, texts[r.doc_id][r.start:r.end], r.first_doc_id) for r in found) == [
        (4, passage, 1), (6, passage, 1)]
    table = docs(spark, texts)
    removed = {r.doc_id: r for r in sentence_spans.remove_sentences(
        table, sentence_spans.repeated_sentences(table)).collect()}
    assert set(removed) == {4, 5, 6} and removed[6].first_docs == [1]
    assert removed[4].text.startswith(prose(9, 36)) and passage[-60:] not in removed[4].text
    assert suffixes.repeated_passages(docs(spark, [])).count() == 0


def test_sentences_without_blanks_between_them():
    assert sentence_spans.sentence_starts("海は青い。空も！山？\n川") == [0, 5, 8, 11, 12]


def test_repeated_sentences_in_passages_of_two(spark):
    passage = f"{prose(45, 29).replace('.', '')}. {prose(46, 29).replace('.', '')}."
    table = docs(spark, [f"{prose(47, 12)} {passage} {prose(48, 12)}", f"{prose(49, 12)} {passage} {prose(50, 12)}"])
    found = sentence_spans.remove_sentences(table, sentence_spans.repeated_sentences(table)).collect()
    assert [(r.doc_id, r.text, r.first_docs) for r in found] == [(1, f"{prose(49, 12)} {prose(50, 12)}", [0])]


def test_passages_whose_middle_an_earlier_document_has(spark):
    line, before, after = prose(30, 36), prose(31, 12), prose(32, 12)
    passage = f"{before} {line} {after}"
    texts = [f"{prose(33, 40)} {line} {prose(34, 40)}", f"é {passage} {prose(35, 40)}", f"{prose(36, 9)} {passage} {prose(37, 9)}"]
    found = suffixes.repeated_passages(docs(spark, texts)).collect()
    assert [(r.doc_id, texts[2][r.start:r.end], r.first_doc_id) for r in found] == [(2, passage, 1)]


def test_repeated_passages_equal_brute_force(spark):
    pick = random.Random(8)
    stock = [prose(i, 40).split() for i in range(100, 106)] + [["on"] * 70, ["on"] * 130]
    texts = [" ".join(w for part in pick.choices(stock, k=4) for w in part[pick.randrange(20):pick.randrange(25, 131)])
             for _ in range(40)]
    seen, expected = set(), set()
    for doc, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        for i, run in enumerate(runs):
            if run in seen:
                expected |= {(doc, j) for j in range(i, i + 50)}
            seen.add(run)
    found = set()
    for r in suffixes.repeated_passages(docs(spark, texts)).collect():
        first = len(texts[r.doc_id][:r.start].split())
        found |= {(r.doc_id, first + j) for j in range(len(texts[r.doc_id][r.start:r.end].split()))}
    assert found == expected and len(expected) > 500


def test_benchmark_items_also_with_changed_words(spark):
    items = [prose(20, 36), prose(21, 12), None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    changed = " ".join("oak" if i % 9 == 4 else w for i, w in enumerate(items[0].split()))
    texts = [None, "", prose(22, 200), f"{prose(23, 77)} {items[0].upper()} {prose(24, 50)}", f"{prose(25, 10)} {changed}",
             items[1], " ".join(items[0].split()[:18])]
    found = decontamination.contaminated(docs(spark, texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(3, 0), (4, 0), (5, 1)]
    assert decontamination.contaminated(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_at_the_start_of_later_documents(spark):
    item = prose(40, 17)
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    # Each text is one word longer than a multiple of four, so the starts take all places between windows.
    texts = [f"{item} {prose(41 + i, 40)}" for i in range(8)]
    found = decontamination.contaminated(docs(spark, texts).coalesce(1), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found) == [(i, 0, 1.0) for i in range(8)]
    assert all(0 <= r.word < 4 for r in found)


def test_benchmark_items_with_as_many_changed_words_as_allowed(spark):
    items, texts = [], []
    for size in range(16, 28):
        words = prose(60 + size, size).split()
        items.append(" ".join(words))
        changed = size * 3 // 10
        middle = (size - changed) // 2
        words[middle:middle + changed] = ["oak"] * changed
        texts += [" ".join(["pine"] * before + words + ["pine"] * 40) for before in range(40, 48)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contaminated(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i // 8) for i in range(len(texts))]


def test_paraphrased_benchmark_items(spark, monkeypatch):
    pick = random.Random(8)
    items = [prose(200 + i, pick.randrange(18, 90)) for i in range(60)]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        for j in pick.sample(range(len(words)), len(words) * 28 // 100):
            words[j] = f"oak{pick.randrange(99)}"
        texts.append(f"{prose(300 + i, 50)} {' '.join(words)} {prose(400 + i, 50)}")
        texts.append(" ".join(w + " oak" * (pick.random() < 0.3) for w in item.split()))
        texts.append(prose(500 + i, 150))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs(spark, texts), benchmark).collect()}
    expected = {(i, i // 3) for i in range(len(texts)) if i % 3 < 2}
    assert found <= expected and len(found) >= 0.9 * len(expected)
    # Items that are sought in several parts; the spaces differ, the checks do not.
    monkeypatch.setattr(decontamination, "ITEM_CHARS", 9000)
    in_parts = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs(spark, texts), benchmark).collect()}
    assert in_parts <= expected and len(in_parts) >= 0.9 * len(expected)


@pytest.mark.parametrize("k", [3, 50])
def test_top_k_equals_brute_force(spark, k):
    pick = random.Random(4)
    vectors = [(i, [pick.randrange(-3, 4) / 8 for _ in range(6)]) for i in range(40)]
    odd = [(90, None), (91, [None] * 6), (92, [float("nan")] * 6), (93, [float("inf")] * 6), vectors[0]]
    table = topk.integer_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    found = sorted(tuple(r) for r in topk.top_k(table, table.where("vec_id % 10 = 0"), k).collect())
    expected = []
    for q, v in vectors[::10]:
        scores = sorted((-sum(int(a * 1024 // 1) * int(b * 1024 // 1) for a, b in zip(v, w, strict=True)), i)
                        for i, w in vectors if i != q)
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    assert found == expected


def test_trigram_query_finds_every_match():
    rule = secret_scan.BASE_RULES[0]
    for text in ('API_KEY="abcdef1"', "passwd=abcdef1", "apikey : abcdef1"):
        assert re.search(rule.pattern, text)
        assert all(any(all(g in text.lower() for g in grams) for grams in clause)
                   for clause in secret_scan.trigram_query(rule.pattern))
