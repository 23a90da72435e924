"""Test cross-job invariants that must hold for any input."""

from random import Random

import pytest

from feeline import PriceBook
from feeline.operators.changes import change_events, with_previous_version
from feeline.operators.columns import CUSTOMER_METHOD_KEYS, PAYMENT_COLUMNS
from feeline.operators.corrections import fee_corrections, fee_differences
from feeline.operators.rating import rate_rows
from feeline.operators.rule_checks import find_strict_overlaps, find_unchanged_versions
from feeline.plans import changes, finance, price_tables, quality, rating
from feeline.sources.inputs import read_inputs
from feeline.sources.schemas import CUSTOM_PRICING, DEFAULT_PRICING, PAYMENTS
from tests.compare import assert_same_table
from tests.hostile import generate_adversarial_tables
from tests.tables import add_input_file, write_inputs


@pytest.fixture
def inputs(spark, hostile_dir):
    return read_inputs(spark, hostile_dir, PAYMENTS, CUSTOM_PRICING, DEFAULT_PRICING)


def test_normalization_removes_overlaps_and_preserves_fees(spark, hostile_dir, inputs):
    payments_df, custom_df, default_df = inputs
    normalized_book = PriceBook.standard(
        price_tables.normalize_timeline(spark, hostile_dir), default_df
    )
    assert find_strict_overlaps(normalized_book).filter("src = 'custom'").isEmpty()
    before, after = (
        rate_rows(payments_df, book)
        .select(*PAYMENT_COLUMNS, "pricing_id", "total_fee")
        .toArrow()
        for book in (PriceBook.standard(custom_df, default_df), normalized_book)
    )
    assert_same_table(after, before)


def test_monthly_bucket_join_returns_exactly_the_active_rules(
    spark, hostile_dir, inputs
):
    buckets_df = price_tables.monthly_rule_buckets(spark, hostile_dir)
    payments_df = inputs[0].selectExpr("*", "trunc(payment_date, 'MM') AS month")
    actual_df = payments_df.join(buckets_df, [*CUSTOMER_METHOD_KEYS, "month"]).filter(
        "valid_from <= payment_date AND payment_date < valid_to"
    )
    columns = [*PAYMENT_COLUMNS, "fixed_rate", "variable_rate"]
    expected_df = rating.match_custom_pricing(spark, hostile_dir)
    assert_same_table(
        actual_df.select(columns).toArrow(), expected_df.select(columns).toArrow()
    )


def test_every_version_is_first_changed_or_unchanged(inputs):
    custom_df = inputs[1]
    category_dfs = (
        with_previous_version(custom_df).filter("previous IS NULL"),
        change_events(custom_df, exact=True),
        find_unchanged_versions(custom_df, exact=True),
    )
    actual_ids = [
        row.pricing_id
        for df in category_dfs
        for row in df.select("pricing_id").collect()
    ]
    assert sorted(actual_ids) == sorted(row.pricing_id for row in custom_df.collect())


def test_rate_with_all_terms_matches_base_fees_without_extra_terms(
    spark, hostile_dir, tmp_path
):
    tables = generate_adversarial_tables(seed=1) | {
        "partner_pricing": [],
        "volume_tiers": [],
    }
    columns = ["payment_id", "total_volume", "priority_name", "total_fee"]
    all_terms_df = rating.rate_with_all_terms(spark, write_inputs(tmp_path, **tables))
    base_df = rating.explain_payment_fees(spark, hostile_dir)
    assert_same_table(
        all_terms_df.select(columns).toArrow(), base_df.select(columns).toArrow()
    )


def test_fee_corrections_match_full_rerating_diff(inputs):
    payments_df, custom_df, default_df = inputs
    custom_subset_df = custom_df.filter("pricing_id < 150")
    expected = fee_differences(
        payments_df,
        PriceBook.standard(custom_df, default_df),
        PriceBook.standard(custom_subset_df, default_df),
    ).toArrow()
    assert expected.num_rows > 0
    assert_same_table(
        fee_corrections(payments_df, custom_df, custom_subset_df, default_df).toArrow(),
        expected,
    )


def test_revenue_bridge_effects_sum_to_fee_change(spark, data_dir):
    for row in finance.revenue_bridge(
        spark, str(data_dir / "sf0.01"), year=2023
    ).collect():
        total_effect = (
            float(row.new_effect + row.lost_effect)
            + row.volume_effect
            + row.price_effect
        )
        assert total_effect == pytest.approx(float(row.fee_after - row.fee_before))


@pytest.mark.parametrize(
    "job",
    [rating.rate_payments, changes.detect_pricing_changes, quality.qc_custom_gaps],
)
def test_output_is_independent_of_row_and_file_order(spark, hostile_dir, tmp_path, job):
    for name, rows in generate_adversarial_tables(seed=1).items():
        Random(0).shuffle(rows)
        for part in range(3):
            add_input_file(tmp_path, name, rows[part::3])
    assert_same_table(
        job(spark, str(tmp_path)).toArrow(), job(spark, hostile_dir).toArrow()
    )


def test_diagnostic_reports_cover_all_affected_records(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    causes = quality.unpriced_payment_causes(spark, input_dir).collect()
    unpriced_df = quality.qc_unpriced_payments(spark, input_dir)
    assert sum(row.n_payments for row in causes) == unpriced_df.count()

    unquoted_df = quality.qc_stale_fx_rates(spark, input_dir).filter(
        "quoted_on IS NULL"
    )
    unconverted_df = rating.convert_fees_fx(spark, input_dir).filter("fx_rate IS NULL")
    assert_same_table(
        *(df.select("payment_id").toArrow() for df in (unquoted_df, unconverted_df))
    )

    partition_keys = "customer_id, payment_method_id"
    rates_expr = "array(fixed_rate, variable_rate)"
    calendar_df = price_tables.effective_price_calendar(spark, input_dir).selectExpr(
        "customer_id",
        "payment_method_id",
        "starts_at AS moves_on",
        f"{rates_expr} <> lag({rates_expr}) OVER (PARTITION BY {partition_keys} ORDER BY starts_at) AS moved",
    )
    changes_df = calendar_df.filter(
        "moved AND moves_on BETWEEN '2025-01-01' AND '2025-03-31'"
    ).drop("moved")
    outlook_df = finance.price_outlook(spark, input_dir).select(changes_df.columns)
    assert set() < set(changes_df.collect()) <= set(outlook_df.collect())
