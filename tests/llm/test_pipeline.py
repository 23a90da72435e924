"""Tests that the pipeline stages drop or redact flagged documents and leave clean ones unchanged."""

import hashlib

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_benchmark_table,
    make_document_table,
    replace_random_words,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
    write_tables,
)


def test_pipeline_drops_flagged_documents_and_redacts_secrets(spark, tmp_path):
    labels = LANGUAGES * 12
    clean_texts = [generate_text(seed, 150, label) for seed, label in enumerate(labels)]
    benchmark_question = generate_text(100, 20)
    text_before_secret = generate_text(101, 60)
    # The password is a fake test credential.
    texts = [
        *clean_texts,
        f"{text_before_secret} password: hunter22",
        clean_texts[0],
        replace_random_words(clean_texts[3], 0, 1),
        f"{generate_text(102, 100)} {benchmark_question}",
        "1234 5678",
        None,
    ]
    input_dir = write_tables(
        tmp_path,
        documents=make_document_table(texts, lang=[*labels, *["aa"] * 6]),
        benchmark=make_benchmark_table([(1, benchmark_question)]),
    )
    expected = [*clean_texts, f"{text_before_secret} password: <SECRET>"]
    assert [
        (row["doc_id"], row["decoded_sha256"])
        for row in collect_sorted(run(spark, input_dir))
    ] == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in enumerate(expected)
    ]


@pytest.mark.parametrize(("name", "apply"), STAGES, ids=[name for name, _ in STAGES])
def test_stages_handle_edge_cases_and_empty_input(spark, tmp_path, name, apply):
    ids = [*range(len(EDGE_CASE_TEXTS)), 5, None]
    table = make_document_table(
        [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[5], "word"], ids, lang=["aa"] * len(ids)
    )
    docs_df = spark.createDataFrame(with_conflicting_columns(table))
    input_dir = write_tables(
        tmp_path, benchmark=make_benchmark_table([(1, "same line"), (None, None)])
    )
    dropped_ids_by_stage = {
        "language_id": {0, 1, 2, 5},
        "near_duplicates": {4, 13},
        "decontamination": {9},
    }

    result_df = apply(spark, docs_df, input_dir)
    rows = collect_sorted(result_df)
    assert {row["doc_id"] for row in rows} == set(ids) - dropped_ids_by_stage.get(
        name, set()
    )
    if apply is not STAGES[-1][1]:
        assert result_df.dtypes == docs_df.dtypes
        assert all(row in collect_sorted(docs_df) for row in rows[:2])
    assert apply(spark, docs_df.limit(0), input_dir).isEmpty()
