"""Test reports against hand-calculated results for a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from feeline import Table
from feeline.plans import (
    changes,
    corrections,
    finance,
    price_tables,
    quality,
    rating,
    runs,
)
from tests.tables import checkout, payment, rule, write_inputs

TABLES = {
    "default_pricing": [rule(1, None, "2024-01-01", None, "0.1", "0.02")],
    "custom_pricing": [
        rule(
            1,
            "A",
            "2024-02-01",
            "2024-03-01",
            "0.1",
            "0.01",
            recorded_at="2024-02-20T00:00",
        ),
        rule(2, "A", "2024-03-01", None, "0.1", "0.04", max_fee="1.5", reason="Review"),
        rule(3, "B", "2024-01-01", None, "0.5", "0.02"),
        rule(4, "B", "2024-01-01", None, "0.7", "0.01", min_fee="5", max_fee="1"),
    ],
    "partner_pricing": [
        rule(9, None, "2024-01-01", None, None, "0.005", partner_id="P")
    ],
    # Expected fees: 2.10 per payment for A, 1.70 per payment for B, -1.90 and no fee for C.
    "payments": [
        payment("a1", "A", "2024-01-15", "100", currency="EUR"),
        payment(
            "a2",
            "A",
            "2024-02-15",
            "200",
            currency="EUR",
            received_at="2024-02-15T00:00",
        ),
        payment("a3", "A", "2024-03-15", "50", currency="EUR"),
        *[payment("b1", "B", "2024-03-15", "100", currency="EUR")] * 2,
        payment("c1", "C", "2024-03-15", "-100", currency="XXX"),
        payment(None, "C", "2024-03-15", "10", "cash", currency="EUR"),
    ],
    "customer_contracts": [
        {"customer_id": "A", "contract_start": "2024-01-10"},
        {"customer_id": "C", "contract_start": "2024-04-01", "partner_id": "P"},
    ],
    "billed_fees": [
        {"line_id": line_id, "payment_id": payment_id, "billed_fee": fee}
        for line_id, payment_id, fee in [
            (1, "a1", "2.11"),
            *[(2, "a2", "2")] * 2,
            (3, "zz", "5"),
        ]
    ],
    "checkouts": [
        checkout(1, "A", "2024-02-20", "paid"),
        checkout(2, "A", "2024-02-29", "abandoned"),
        *[checkout(3, "A", "2024-03-01", "fraud")] * 2,
        checkout(4, "A", "2024-03-31", "paid"),
    ],
    "method_costs": [
        {
            "cost_id": 1,
            "payment_method_id": "card",
            "starts_at": "2024-01-01",
            "fixed_cost": "2",
        }
    ],
    "fx_rates": [
        {"quote_id": quote_id, "currency": "EUR", "quoted_on": day, "fx_rate": "1"}
        for quote_id, day in enumerate(["2024-01-15", "2024-03-11"])
    ],
}

TIMELINE_FINDINGS = """
    qc_custom_overlaps 2 warning False
    qc_custom_duplicate_starts 1 warning False
"""
RATING_FINDINGS = f"""{TIMELINE_FINDINGS}
    qc_unpriced_payments 1 warning False
    qc_multiple_matches 2 warning False
    qc_negative_fees 1 warning False
"""
# EXPECTED lists each job's rows, with - for null. Longer reports are filtered before comparison.
FILTERS_BY_JOB = {
    finance.revenue_rollup: "level >= 6",
    finance.margin_scenarios: "custom_shift > 0 AND default_shift < 0",
    rating.match_default_pricing: "customer_id <> 'A'",
    rating.rate_with_partner_overrides: "NOT payment_id <=> 'b1'",
    runs.rating_quality_suite: "NOT passed",
    runs.timeline_quality_suite: "NOT passed",
    runs.qc_summary: "NOT passed",
}
EXPECTED = {
    finance.fee_ledger: """
        A 2024-01-15 1 2.1 0 2.1 2.1
        A 2024-02-15 1 2.1 0 2.1 4.2
        A 2024-03-15 1 2.1 0 2.1 6.3
        B 2024-03-15 2 3.4 0 3.4 3.4
        C 2024-03-15 2 0 1.9 -1.9 -1.9
    """,
    finance.month_end_close: """
        2024-01-01 1 2.1 0 0 0 0 1 2.1
        2024-02-01 1 2.1 0 0 0 0 1 2.1
        2024-03-01 5 3.6 0 1.7 -1.9 -1.3 2 2.5
    """,
    finance.reconcile_billing: """
        a1 2.1 2.11 0.01 match
        a2 2.1 2 -0.1 mismatch
        a3 2.1 - - unbilled
        b1 1.7 - - unbilled
        c1 -1.9 - - unbilled
        zz - 5 - orphan
    """,
    finance.revenue_summary: """
        A card 2024-01-01 1 0 100 0.1 2 2.1
        A card 2024-02-01 1 0 200 0.1 2 2.1
        A card 2024-03-01 1 0 50 0.1 2 2.1
        B card 2024-03-01 2 0 200 1.4 2 3.4
        C card 2024-03-01 1 0 -100 0.1 -2 -1.9
        C cash 2024-03-01 1 1 10 0 0 0
    """,
    finance.revenue_rollup: """
        6 - - custom_pricing 4 450 7.6 0.0168889
        6 - - default_pricing 2 0 0.2 -
        6 - - none 1 10 0 0
        7 - - - 7 460 7.8 0.0169565
    """,
    finance.margin_report: """
        A 2024-01-01 1 0 2.1 2 0.1 0
        A 2024-02-01 1 0 2.1 2 0.1 0
        A 2024-03-01 1 0 2.1 2 0.1 0
        B 2024-03-01 2 0 3.4 4 -0.6 2
        C 2024-03-01 2 1 -1.9 2 -3.9 1
    """,
    finance.margin_scenarios: "0.0025 -0.0025 card 6 6.3 12 -5.7 3",
    finance.custom_discount_backtest: """
        A 2 4.2 5.2 1 1
        B 2 3.4 4.2 0.8 0
    """,
    finance.time_to_custom_pricing: """
        A 2024-01-15 2024-02-15 36 1 2.1
        C - - - 0 0
    """,
    finance.price_elasticity: "card 4 2 -1",
    corrections.backdated_rule_corrections: "A 2024-02-01 1 0 2",
    price_tables.publish_validated_rules: """
        custom 1 published 1 0
        custom 2 published 1 0
        custom 3 published 0 0
        custom 4 bad_fixed_rate 2 1.6
        default 1 published 2 0
    """,
    rating.match_default_pricing: """
        b1 B 2024-03-15 card 100 2024-01-01 - 0.1 0.02 2 default_pricing
        b1 B 2024-03-15 card 100 2024-01-01 - 0.1 0.02 2 default_pricing
        c1 C 2024-03-15 card -100 2024-01-01 - 0.1 0.02 2 default_pricing
    """,
    rating.rate_with_partner_overrides: """
        a1 100 default_pricing 1 0.1 2 2.1
        a2 200 custom_pricing 1 0.1 2 2.1
        a3 50 custom_pricing 2 0.1 2 2.1
        c1 -100 partner_pricing 9 0 -0.5 -0.5
        - 10 none - 0 0 0
    """,
    changes.pricing_timeline: """
        A card 2024-02-01 2024-03-01 0.1 0.01 - -
        A card 2024-03-01 - 0.1 0.04 0.1 0.01
        B card 2024-01-01 - 0.5 0.02 - -
        B card 2024-01-01 - 0.7 0.01 0.5 0.02
    """,
    changes.pricing_audit_trail: """
        1 A card 2024-02-01 - first - - - - 19
        2 A card 2024-03-01 1 rate_change 0 0.03 - Review 0
        3 B card 2024-01-01 - first - - - - 0
        4 B card 2024-01-01 3 rate_change 0.2 -0.01 - - 0
    """,
    changes.audit_dashboard_totals: """
        2024-01-01 card unknown 1 1 0 0 1
        2024-03-01 card review 1 1 1 0 0
    """,
    changes.unstable_pricing: """
        A 1 - -
        B 1 - -
    """,
    changes.volume_rate_correlation: "card 2 -1",
    changes.change_checkout_effect: "2 A card 2024-03-01 2 1 0 1 0 1 -0.5",
    changes.change_fee_effect: """
        2 A card 2024-03-01 1 50 1.5
        4 B card 2024-01-01 2 200 -1.6
    """,
    quality.qc_contradictory_bounds: "custom 4 B card 2024-01-01 - 5 1",
    quality.qc_ambiguous_matches: "b1 100 2 1 2 1.7 2.5\n" * 2,
    quality.qc_repeated_payment_ids: "b1 2 1 False",
    quality.qc_stale_fx_rates: """
        a2 A card 2024-02-15 200 EUR 2024-01-15 31 stale_quote
        c1 C card 2024-03-15 -100 XXX - - no_quote
    """,
    quality.unpriced_payment_causes: "cash no_payment_id - 1 10 0",
    runs.timeline_quality_suite: TIMELINE_FINDINGS,
    runs.rating_quality_suite: RATING_FINDINGS,
    runs.qc_summary: RATING_FINDINGS,
}


def format_sorted_rows(df):
    def format_value(value):
        if isinstance(value, Decimal | float):
            return f"{float(value):g}"
        return "-" if value is None else str(value)

    return sorted(" ".join(map(format_value, row)) for row in df.collect())


def parse_sorted_lines(text):
    return sorted(filter(None, map(str.strip, text.splitlines())))


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.fixture(scope="module")
def reports(spark, input_dir):
    def run_report(job):
        return format_sorted_rows(
            job(spark, input_dir).filter(FILTERS_BY_JOB.get(job, "true"))
        )

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_report, job) for job in EXPECTED}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(reports, job):
    assert reports[job].result() == parse_sorted_lines(EXPECTED[job])


def test_month_end_close_partitions_by_month_and_is_idempotent(
    spark, input_dir, tmp_path
):
    for _ in range(2):
        finance.month_end_close(spark, input_dir, str(tmp_path))
    for name, n_rows in {"payments": 5, "fee_ledger": 3, "invoice_lines": 4}.items():
        march_folders = Table(spark, f"{tmp_path}/month_end_close/{name}").folders(
            ["2024-03-01"]
        )
        assert spark.read.parquet(*march_folders).count() == n_rows


def test_price_outlook_lists_each_change_per_customer_and_method(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        payments=[
            payment("a", "A", "2024-12-31"),
            payment("d", "dormant", "2022-01-01"),
        ],
        custom_pricing=[
            rule(1, "A", "2024-01-01", None, "0", "0.02"),
            rule(2, "A", "2025-01-10", "2025-03-01", "0", "0.09"),
            rule(3, "A", "2025-04-01", None, "0", "0.5"),
        ],
        default_pricing=[rule(1, None, "2020-01-01", "2025-03-31", "1", None)],
    )
    assert format_sorted_rows(
        finance.price_outlook(spark, input_dir)
    ) == parse_sorted_lines(
        """
        A card 2025-01-10 custom_pricing 0 0.02 custom_pricing 0 0.09 1 100 7
        A card 2025-03-01 custom_pricing 0 0.09 custom_pricing 0 0.02 1 100 -7
        dormant card 2025-03-31 default_pricing 1 0 none 0 0 0 0 0
    """
    )
