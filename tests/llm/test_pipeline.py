"""End-to-end tests for the corpus pipeline. The toxic term in the test documents is synthetic."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import documents, random_words

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: " ".join(random_words(rng, 80, 300)) for doc_id in range(200)}
    texts |= {doc_id: f"{texts[doc_id]} zorblat zorblatish" for doc_id in range(40)}
    texts |= {
        200: texts[50].replace(" ", "", 3),
        201: texts[60] + " and so on",
        202: None,
        203: "",
    }
    rows = [
        (doc_id, text, None, "b" if doc_id % 4 else None)
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[70], (None, "nameless", None, "b")], SCHEMA)
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 40)) for doc_id in range(200)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    input_columns = docs_df.columns
    stage_id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    raw, non_toxic, deduped, near_deduped, mixed, encoded = stage_id_counts
    assert set(raw - non_toxic) == set(range(40))
    assert set(non_toxic - deduped) == {None, 70, 200, 203}
    assert set(deduped - near_deduped) == {201}
    assert {mixed[doc_id] for doc_id in range(40, 200, 4)} == {2, 3}
    assert {mixed[doc_id] for doc_id in range(41, 200, 4)} == {0, 1}
    assert encoded == mixed and docs_df.filter("NOT round_trip").isEmpty()


def test_long_document_is_deduplicated_without_truncation(spark, tmp_path):
    text = " ".join(random_words(random.Random(1), 200_000))
    rows = [
        (1, text, "en", "a"),
        (2, text, "en", "a"),
        (3, f"{text} the end", "en", "a"),
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    [row] = corpus_pipeline.run(spark, str(tmp_path)).drop("token_ids").collect()
    assert row.doc_id == 1 and row.round_trip and row.n_tokens > 200_000


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
