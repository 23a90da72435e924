"""Test that jobs write the same final tables after interruptions, reruns or incremental loads."""

from pathlib import Path

import pytest

from feeline import Table
from feeline.operators.maintenance import merge_payments
from feeline.plans import (
    corrections,
    corrections_sql,
    finance,
    rating,
    runs,
    runs_sql,
    streams,
)
from feeline.sources.inputs import read_input
from feeline.sources.layouts import BY_RECEIVED_MONTH
from feeline.sources.schemas import PAYMENTS
from tests.compare import assert_matches_sql, run_sql
from tests.faults import simulate_executor_loss, stopping_after
from tests.statements import SQL_BY_JOB
from tests.tables import add_input_file, payment, rule, write_inputs


def list_commit_files(output_dir: Path) -> set[Path]:
    return set(output_dir.glob("*/commits/*.json"))


@pytest.mark.parametrize(
    "job",
    [
        corrections.upsert_payments,
        corrections.apply_pricing_edits,
        corrections.rate_incremental,
        finance.monthly_invoices,
    ],
)
def test_job_is_idempotent_across_restarts_and_reruns(
    spark, hostile_dir, tmp_path, job
):
    with stopping_after(commits=1):
        job(spark, hostile_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            job(spark, hostile_dir, str(tmp_path)), SQL_BY_JOB[job], hostile_dir
        )


@pytest.mark.parametrize(
    "job",
    [
        rating.rate_payments,
        streams.rate_stream_live_rules,
        streams.stream_unbilled_payments,
    ],
)
def test_job_recovers_from_executor_loss(
    spark, hostile_dir, as_if_large, monkeypatch, job
):
    original_rewrite = Table.rewrite

    def rewrite_after_executor_loss(*args):
        simulate_executor_loss(spark)
        original_rewrite(*args)

    monkeypatch.setattr(Table, "rewrite", rewrite_after_executor_loss)
    result_df = job(spark, hostile_dir)
    for _ in range(2):
        assert_matches_sql(result_df, SQL_BY_JOB[job], hostile_dir)
        simulate_executor_loss(spark)


def test_full_run_skips_committed_outputs_on_resume(spark, hostile_dir, tmp_path):
    with stopping_after(commits=5):
        runs.full_pricing_run(spark, hostile_dir, str(tmp_path))
    assert len(list_commit_files(tmp_path)) == 5
    summary_df = runs.full_pricing_run(spark, hostile_dir, str(tmp_path))
    assert len(list_commit_files(tmp_path)) == 16
    assert_matches_sql(summary_df, runs_sql.OUTPUT_TOTALS, hostile_dir)
    for name, expected_sql in runs_sql.STORED_OUTPUTS.items():
        assert_matches_sql(
            Table(spark, str(tmp_path / name)).read(), expected_sql, hostile_dir
        )


def test_full_run_detects_new_input_files(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    initial_df = runs.full_pricing_run(spark, input_dir, output_dir)
    assert_matches_sql(initial_df, runs_sql.OUTPUT_TOTALS, input_dir)
    add_input_file(tmp_path / "in", "payments", [payment("p", "A", "2024-01-01")])
    refreshed_df = runs.full_pricing_run(spark, input_dir, output_dir)
    assert_matches_sql(refreshed_df, runs_sql.OUTPUT_TOTALS, input_dir)


def test_merge_result_is_independent_of_load_order(spark, hostile_dir, tmp_path):
    payments_df = read_input(spark, hostile_dir, PAYMENTS)
    table = Table(spark, str(tmp_path), BY_RECEIVED_MONTH)
    for bucket in (2, 0, 1, 0):
        merge_payments(
            table,
            payments_df.filter(f"pmod(hash(received_at, total_volume), 3) = {bucket}"),
        )
    assert_matches_sql(table.read(), corrections_sql.MERGED_PAYMENTS, hostile_dir)


def test_payments_without_an_id_are_quarantined(spark, hostile_dir, tmp_path):
    corrections.upsert_payments(spark, hostile_dir, str(tmp_path))
    quarantine_df = Table(spark, str(tmp_path / "payments_without_id")).read()
    assert_matches_sql(
        quarantine_df, "FROM payments WHERE payment_id IS NULL", hostile_dir
    )


def test_incremental_rating_rewrites_only_affected_month_partitions(spark, tmp_path):
    history = [payment(f"p{month}", "A", f"2024-0{month}-15") for month in (1, 2, 3, 4)]
    late_payment = payment("late", "A", "2024-01-20", received_at="2024-12-05T00:00")
    april_rule = rule(2, "A", "2024-04-01", None, "2", "0")
    input_dir = write_inputs(
        tmp_path / "in",
        payments=[*history, late_payment],
        custom_pricing=[rule(1, "A", "2024-01-01", "2024-04-01", "1", "0"), april_rule],
        pricing_edits=[
            april_rule | {"edit_id": 1, "op": "upsert", "ends_at": "2024-04-10"}
        ],
    )

    def rate_and_collect_fees():
        rated_df = corrections.rate_incremental(spark, input_dir, str(tmp_path / "out"))
        return {row.payment_id: row.total_fee for row in rated_df.collect()}

    assert rate_and_collect_fees() == {"p1": 1, "p2": 1, "p3": 1, "p4": 0, "late": 1}
    rewritten_partitions = {
        path.name for path in (tmp_path / "out").glob("rate_incremental/v2-*/*=*")
    }
    assert rewritten_partitions == {
        "payment_month=2024-01-01",
        "payment_month=2024-04-01",
    }

    # An edit that restores the original rule must also trigger re-rating of its month.
    add_input_file(
        tmp_path / "in", "pricing_edits", [april_rule | {"edit_id": 2, "op": "upsert"}]
    )
    assert rate_and_collect_fees() == {"p1": 1, "p2": 1, "p3": 1, "p4": 2, "late": 1}


def test_every_payment_is_billed_or_recorded_as_exception(spark, hostile_dir, tmp_path):
    invoices_df = finance.monthly_invoices(spark, hostile_dir, str(tmp_path))
    exceptions = Table(spark, str(tmp_path / "invoice_exceptions")).read().collect()
    payment_count = run_sql(
        "SELECT count(DISTINCT payment_id) + count(*) - count(payment_id) AS n FROM payments",
        hostile_dir,
    )
    billed_count = sum(row.n_billed for row in invoices_df.collect())
    assert billed_count + len(exceptions) == payment_count["n"][0].as_py()
    assert {(row.status, row.reason) for row in exceptions} == {
        ("set_aside", "no_payment_id"),
        ("set_aside", "no_customer"),
        ("set_aside", "no_date"),
        ("set_aside", "no_currency"),
        ("held", "no_rule"),
        ("held", "no_volume"),
        ("held", "no_fx_rate"),
    }
