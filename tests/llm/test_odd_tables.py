"""Tests that every job preserves the row count of empty tables and tables with duplicates or nulls."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from feeline.llm import arrays
from feeline.llm.__main__ import JOBS
from feeline.llm.quality import with_text_metrics
from feeline.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_benchmark_table,
    make_document_table,
    collect_sorted,
    make_page_table,
    with_conflicting_columns,
    write_tables,
)


def build_edge_case_tables(texts):
    ids = [i % 11 or None for i in range(len(texts))]
    labels = [(None, "aa", "bb")[i % 3] for i in range(len(texts))]
    tables = {
        "documents": make_document_table(texts, ids, lang=labels, source=labels),
        "pages": make_page_table(zip(ids, labels, texts)),
        "benchmark": make_benchmark_table(zip(ids[:9], texts)),
    }
    return {
        name: with_conflicting_columns(pa.concat_tables([t, t]))
        for name, t in tables.items()
    }


@pytest.fixture(scope="module", params=[EDGE_CASE_TEXTS, ()], ids=["odd", "empty"])
def outcomes(request, spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **build_edge_case_tables(request.param)
    )
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda job=job: job(spark, input_dir).toArrow())
            for name, job in JOBS.items()
        }
    return futures, 2 * len(request.param)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_one_row_per_input_row(outcomes, name):
    futures, n_rows = outcomes
    table = futures[name].result()
    assert table.num_rows == n_rows
    assert len(set(table.column_names)) == table.num_columns
    assert "clash" not in str(table.to_pylist())


def test_handles_invalid_utf8_and_special_characters_in_column_names(spark):
    # The hex literal is an invalid UTF-8 byte followed by a fake credential, token=abcdef.
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, string(X'FF20746F6B656E3D616263646566') AS `a.``b`"
    )
    (row,) = collect_sorted(
        with_text_metrics(find_secrets(docs_df, text_col="a.`b"), "a.`b").drop("a.`b")
    )
    assert (row["n_words"], row["secrets"]) == (
        2,
        [{"kind": "assign", "start": 8, "end": 14}],
    )


def test_chunk_slices_splits_on_row_boundaries_and_isolates_oversized_rows(monkeypatch):
    monkeypatch.setattr(arrays, "_CHUNK_SIZE", 4)
    texts = pa.array(["skipped", "ab", "cd", "", "efghijk", "l"])[1:]
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in arrays.chunk_slices(texts)
    ]
    assert chunks == [["ab", "cd", ""], ["efghijk"], ["l"]]
