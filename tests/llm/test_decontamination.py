"""Tests for detecting benchmark passages in full documents and reporting their original offsets."""

import pytest

from feeline.llm import inputs, jobs
from feeline.llm.decontamination import find_contamination
from feeline.llm.jobs_sql import BENCHMARK_OVERLAP
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_benchmark_table,
    make_document_table,
    make_documents_df,
    collect_sorted,
    generate_text,
    write_tables,
)

QUESTION_WORDS = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[5:25]).upper()),
    (3, "a a a"),
    (3, "Éclair İstanbul"),
    (4, "?!"),
    (5, None),
    (6, "word"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(",\n".join(QUESTION_WORDS[3:end]) for end in (15, 16, 30)),
    *(
        f"{generate_text(2, n_words, 'bb')} {' '.join(QUESTION_WORDS[:13])}"
        for n_words in (247, 248)
    ),
    "x" + " ".join(QUESTION_WORDS[:13]),
    " ".join(QUESTION_WORDS[:6]),
    " ".join(QUESTION_WORDS[6:13]),
    "éclair İstanbul",
]


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path,
        documents=make_document_table(TEXTS),
        benchmark=make_benchmark_table(BENCHMARK_ITEMS),
    )


def test_matches_reference_sql_on_edge_cases(spark, folder):
    assert_matches_sql(jobs.benchmark_overlap(spark, folder), BENCHMARK_OVERLAP, folder)


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    assert_matches_sql(
        jobs.benchmark_overlap(spark, input_dir), BENCHMARK_OVERLAP, input_dir
    )


def test_multi_pass_matches_single_pass(spark, folder, as_if_large):
    docs_df = inputs.read_table(spark, folder)
    benchmark_df = inputs.read_table(spark, folder, "benchmark")
    multi_pass_df = find_contamination(docs_df, benchmark_df, windows_per_pass=10)
    assert collect_sorted(multi_pass_df) == collect_sorted(
        find_contamination(docs_df, benchmark_df)
    )


def test_passage_offsets_refer_to_original_text(spark):
    text = "😀 é -- WHO,  wrote it?! Then: Ada\tL."
    benchmark_df = spark.createDataFrame(
        [(None, "Who wrote it", "ada l")], "id int, q string, a string"
    )
    result_df = find_contamination(
        make_documents_df(spark, [text]),
        benchmark_df,
        item_id_col="id",
        item_text_cols=["q", "a"],
    )
    (row,) = collect_sorted(result_df)
    assert [text[span["start"] : span["end"]] for span in row["passages"]] == [
        "WHO,  wrote it",
        "Ada\tL",
    ]
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (8, 5, [""])
