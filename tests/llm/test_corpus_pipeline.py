"""The stages of the corpus pipeline together, on small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SHARED = "This line is long enough to be found in many documents."


def test_a_shared_line_outlasts_the_earlier_copies_of_its_holder(spark, documents):
    story = " ".join(f"word{i}" for i in range(200))
    rows = [(i, f"{SHARED}\nOwn text of the document with number {i}") for i in range(1, 6)]
    docs = documents([*rows, (6, f"{story}\n{SHARED}"), (7, f"{story} end\n{SHARED}")])
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.keep_one_of_similar):
        docs = stage(spark, docs, "")
    found = {r.doc_id: r.text for r in docs.collect()}
    assert found.keys() == {1, 2, 3, 4, 5, 7} and SHARED in found[7]


STORY = "The old house by the river has stood there for more than two hundred years and people say that it was once a mill."
CLASHES = ("counts", "kept", "n_dropped", "_clean", "_lines", "_loser", "_spans", "component_id", "n_lines", "document")


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Documents with and without ids, with columns named like those that operators make for themselves."""
    # The password in one text is made up for the test.
    texts = {1: STORY, 2: None, 3: STORY.replace("river", "sea") + " password = hunter2hunter2", None: "I have never been to that place but my friends told me about it, and they say that it is the best one in the whole country."}
    rows = [(i, text, "en", *(f"{i}" for _ in CLASHES)) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"`{name}` string" for name in CLASHES))


def test_stages_keep_rows_without_ids_and_columns_of_any_name(spark, odd_documents):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        docs = after
    found = {r.doc_id: r for r in docs.collect()}
    assert found.keys() == {1, 3, None}
    assert "hunter2" not in found[3].text and "<SECRET>" in found[3].text and found[1].text == STORY
    assert all(row[name] == str(i) for i, row in found.items() for name in CLASHES)


def test_packing_takes_what_the_other_stages_leave(spark, odd_documents):
    packed = corpus_pipeline.pack_sequences(spark, odd_documents.limit(3), "").collect()
    assert all(r.length > 0 for r in packed)


def test_the_whole_pipeline_runs_on_a_folder_and_on_an_empty_table(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/some/documents.parquet")
    odd_documents.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {1, 3, None}
    assert packed.groupBy("doc_id").agg((F.sum("length") == F.max("doc_tokens")).alias("whole")).filter("NOT whole").isEmpty()
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").isEmpty()
