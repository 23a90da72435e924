"""Test rule range checks against hand-calculated expected results."""

from collections import Counter
from decimal import Decimal
from functools import partial
from itertools import count

import pytest

from feeline.plans import quality
from tests.tables import rule, write_inputs

# One test case per customer ID. All date ranges are in 2024.
TIMELINES = {
    "touching": [("01-01", "02-01"), ("02-01", None)],
    "one-day hole": [("01-01", "01-31"), ("02-01", None)],
    "two-day hole": [("01-01", "01-30"), ("02-01", None)],
    "overlap": [("01-01", "03-01"), ("02-01", None)],
    "identical": [("01-01", "02-01"), ("01-01", "02-01")],
    "same start": [("01-01", "02-01"), ("01-01", "03-01")],
    "nested": [("01-01", "12-01"), ("02-01", "03-01"), ("04-01", "05-01")],
    "inverted": [("03-01", "02-01")],
    "empty": [("03-01", "03-01")],
}


@pytest.mark.parametrize(
    ("check", "findings"),
    [
        (
            quality.qc_custom_overlaps,
            {"touching": 2, "overlap": 2, "same start": 2, "nested": 4},
        ),
        (
            quality.qc_strict_overlaps,
            {"overlap": 1, "identical": 1, "same start": 1, "nested": 2},
        ),
        (quality.qc_custom_duplicate_starts, {"identical": 1, "same start": 1}),
        (quality.qc_custom_inverted_ranges, {"inverted": 1}),
        (partial(quality.qc_inverted_ranges, exact=True), {"inverted": 1, "empty": 1}),
        (quality.qc_custom_gaps, {"two-day hole": 1, "nested": 1}),
        (quality.qc_strict_gaps, {"one-day hole": 1, "two-day hole": 1}),
    ],
)
def test_range_checks_report_expected_violations(spark, tmp_path, check, findings):
    ids = count()
    rules = [
        rule(next(ids), case, f"2024-{start}", end and f"2024-{end}", "0.1", "0.01")
        for case, ranges in TIMELINES.items()
        for start, end in ranges
    ]
    violations = check(spark, write_inputs(tmp_path, custom_pricing=rules)).collect()
    assert Counter(row.customer_id for row in violations) == findings


def test_overlap_check_does_not_pair_duplicate_ranges_with_each_other(spark, tmp_path):
    duplicate_rules = [
        rule(n, "A", "2024-01-01", "2024-02-01", "0.1", "0.01")
        for n in range(1, 25_002)
    ]
    next_rule = rule(0, "A", "2024-02-01", None, "0.1", "0.01")
    input_dir = write_inputs(tmp_path, custom_pricing=[*duplicate_rules, next_rule])
    assert quality.qc_custom_overlaps(spark, input_dir).count() == 2 * len(
        duplicate_rules
    )


@pytest.mark.parametrize(
    ("bounds", "flagged"),
    [
        ({}, {"negative"}),
        ({"highest": Decimal("0.5")}, {"negative", "high"}),
        ({"lowest": None, "highest": Decimal("0.5")}, {"high"}),
        ({"lowest": None}, set()),
    ],
)
def test_flags_out_of_bounds_rates(spark, tmp_path, bounds, flagged):
    rates = {
        "negative": (None, "-0.01"),
        "on the bounds": ("0", "0.5"),
        "high": ("0.5001", None),
    }
    rules = [
        rule(n, case, None, None, *rate_pair)
        for n, (case, rate_pair) in enumerate(rates.items())
    ]
    violations_df = quality.qc_rate_bounds(
        spark, write_inputs(tmp_path, custom_pricing=rules), **bounds
    )
    assert {row.customer_id for row in violations_df.collect()} == flagged
