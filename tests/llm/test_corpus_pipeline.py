"""Every stage of the corpus pipeline on small stored tables with odd rows."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = "The keeper wrote down every ship that passed the rock, and in the winter he counted the days until spring."
OTHER = "Bread is made from flour, water and salt; it rests for an hour before it goes into the oven again."
ITEM = "Which of the following rivers flows through more capital cities than any other one? It is the blue Danube."


@pytest.fixture()
def stage(spark, scratch):
    def run(name, texts, ids=None):
        """What the stage keeps of the texts, as sorted pairs of id and text."""
        rows = [(i, t, "en", "web", len(t or "")) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        folder = f"{scratch}/{name}{len(texts)}"
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        kept = dict(pipeline.STAGES)[name](spark, docs, folder)
        assert kept.columns[:len(docs.columns)] == docs.columns
        return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    return run


def test_language_rejects_texts_without_letters(stage):
    assert stage("language", [STORY, None, "", "12 + 30", STORY], [1, 2, 3, 4, None]) == [(1, STORY), (None, STORY)]
    assert stage("language", []) == []


def test_one_row_of_each_group_of_copies_stays(stage):
    texts = [STORY, STORY, STORY, STORY.upper(), OTHER, OTHER, None, ""]
    kept = stage("near_duplicates", texts, [5, 5, None, 6, None, None, 7, 8])
    assert sorted((t or "").lower() for _, t in kept) == ["", OTHER.lower(), STORY.lower()]
    assert stage("near_duplicates", []) == []


def test_documents_with_benchmark_items_go(stage):
    assert stage("benchmark_leaks", [STORY, f"{OTHER} {ITEM} {OTHER}", None, ""]) == [(0, STORY), (2, None), (3, "")]
    assert stage("benchmark_leaks", [ITEM, STORY, OTHER, ITEM, STORY], [None, None, 7, 7, 7]) == [(7, OTHER), (7, STORY), (None, STORY)]
    assert stage("benchmark_leaks", []) == []


def test_secrets_are_masked(stage):
    # The credential is made up for the test.
    assert stage("secrets", [f"{STORY} token=abcdef123", None, STORY], [None, 2, 2]) == [
        (2, STORY), (2, None), (None, f"{STORY} [assign]")]


def test_pieces_are_added_to_every_row(stage):
    assert stage("pieces", [STORY, None, STORY], [1, None, 1]) == [(1, STORY), (1, STORY), (None, None)]
    assert stage("pieces", []) == []
