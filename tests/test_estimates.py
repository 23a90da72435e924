"""Sketch-based jobs match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from feeline.plans import finance
from feeline.plans.inputs_sql import PAYMENT_MONTH, RATING_CTE
from tests.compare import run_sql

SORTED_FEES_SQL = f"""{RATING_CTE}
    SELECT payment_method_id, {PAYMENT_MONTH} AS month, list(total_fee ORDER BY total_fee) AS fees
    FROM rated WHERE priority_id IS NOT NULL AND total_fee IS NOT NULL GROUP BY ALL
"""
EXACT_ACTIVITY_SQL = f"""{RATING_CTE},
    known AS (FROM rated WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL)
    SELECT day, priority_name, count(*) AS n_payments, count(DISTINCT customer_id) AS n_customers
    FROM (SELECT DISTINCT payment_date AS day, priority_name FROM known)
    JOIN known USING (priority_name)
    WHERE payment_date BETWEEN day - 29 AND day GROUP BY ALL
"""


@pytest.fixture(params=["sample", "hostile"])
def input_dir(request, data_dir, hostile_dir):
    return hostile_dir if request.param == "hostile" else str(data_dir / "sf0.1")


def test_quantiles_are_observed_fees_within_rank_error(spark, input_dir):
    fees_by_group = {
        (group["payment_method_id"], group["month"]): group["fees"]
        for group in run_sql(SORTED_FEES_SQL, input_dir).to_pylist()
    }
    rows = finance.approx_fee_quantiles(spark, input_dir).collect()
    assert len(rows) == len(fees_by_group)
    for row in rows:
        fees = fees_by_group[row.payment_method_id, row.month]
        assert row.n == len(fees)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(fees, estimate) + 1, bisect_right(fees, estimate) + 1
            )
            assert any(
                abs(rank - quantile * row.n) <= 0.001 * row.n + 1 for rank in ranks
            )


def test_active_customer_estimates_are_within_five_percent(spark, input_dir):
    groups = run_sql(EXACT_ACTIVITY_SQL, input_dir).to_pylist()
    exact_counts = {(group["day"], group["priority_name"]): group for group in groups}
    rows = finance.approx_active_customers(spark, input_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        expected = exact_counts[row.payment_date, row.priority_name]
        assert row.n_payments == expected["n_payments"]
        assert row.n_customers == pytest.approx(expected["n_customers"], rel=0.05)
