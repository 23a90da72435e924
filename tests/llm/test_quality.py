"""Tests for exact text metrics and host filtering by failure rates shrunk towards a fitted prior."""

import random

import pytest

from feeline.frames import summarize
from feeline.llm import inputs, jobs
from feeline.llm.jobs_sql import TEXT_MEASURES
from feeline.llm.quality import assess_quality, host_failure_rates, with_text_metrics
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    collect_sorted,
    generate_text,
    read_sample_texts,
    write_tables,
)


def test_text_metrics_match_reference_sql(spark, tmp_path, data_dir):
    rng = random.Random(0)
    repetitive_texts = (
        "".join(rng.choices(["a ", "b ", "é\n", "|"], k=size)) for size in range(120)
    )
    texts = [*EDGE_CASE_TEXTS, *read_sample_texts(data_dir), *repetitive_texts]
    input_dir = write_tables(tmp_path, documents=make_document_table(texts))
    quality_df = jobs.quality_verdicts(spark, input_dir)
    assert_matches_sql(
        quality_df.select(quality_df.columns[:7]), TEXT_MEASURES, input_dir
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many n-grams, about ten pairs are expected to collide on 32 bits of their hashes.
    unique_text = " ".join(f"w{i}" for i in range(300_000))
    texts = [unique_text, f"{unique_text} w7 w8 w9 w10 w11", "a b c d e e d c b a"]
    rows = collect_sorted(
        with_text_metrics(make_documents_df(spark, texts)).drop("text")
    )
    assert [row["n_repeat_words"] for row in rows] == [0, 10, 0]


def test_low_quality_host_is_blocked_only_with_enough_documents(spark, as_if_large):
    counts_by_source = {
        "https://WWW.Spam.example:80/p": (40, 10),
        "tiny.example": (2, 1),
        None: (5, 1),
    }
    counts_by_source |= {f"good{i}.example/page": (i % 3, 20) for i in range(60)}
    sources = [
        source
        for source, counts in counts_by_source.items()
        for _ in range(sum(counts))
    ]
    valid_text = generate_text(1, 30)
    texts = [
        text
        for n_failed, n_passed in counts_by_source.values()
        for text in ["no"] * n_failed + [valid_text] * n_passed
    ]
    rows = collect_sorted(
        assess_quality(make_documents_df(spark, texts, source=sources))
    )
    assert len(rows) == len(texts)
    passing_row_by_host = {row["host"]: row for row in rows if not row["failed_rules"]}
    assert [host for host, row in passing_row_by_host.items() if not row["kept"]] == [
        "spam.example"
    ]
    assert 0.5 < passing_row_by_host["spam.example"]["host_failure_rate"] < 0.8
    assert passing_row_by_host[None]["host_failure_rate"] is None


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(0)
    rows = [("probe", ["too_short"])]
    for host in range(1500):
        failure_rate, n_docs = rng.betavariate(2, 8), 5 + host % 20
        rows += [
            (str(host), ["too_short"] * (rng.random() < failure_rate))
            for _ in range(n_docs)
        ]
    rule_results_df = spark.createDataFrame(
        rows, "host string, failed_rules array<string>"
    )
    probe_row = host_failure_rates(rule_results_df).filter("host = 'probe'").first()
    assert probe_row.host_failure_rate == pytest.approx((1 + 2) / (1 + 2 + 8), abs=0.02)


def test_quality_filter_agrees_with_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    quality_df = jobs.quality_verdicts(spark, input_dir).filter("NOT base_failed")
    labelled_df = quality_df.join(
        inputs.read_table(spark, input_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        summarize(labelled_df, ["quality"], share="avg(int(kept))").collect()
    )
    assert keep_rate_by_label[1] > 0.99
    assert keep_rate_by_label[0] < 0.15
