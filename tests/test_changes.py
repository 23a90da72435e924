"""Tests for pricing change detection and governance, with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from feeline.plans import changes, quality
from tests.tables import build_rate_change_rules, payment, rule, write_inputs

# Monthly (fixed_rate, variable_rate) pairs for one pricing timeline, starting in January.
MONTHLY_RATES = [
    ("0.10", "0.01"),
    ("0.10", "0.01"),
    ("0.20", "0.01"),
    ("0.20", "0"),
    ("0.20", None),
    (None, None),
    ("0.30", "0.03"),
]


@pytest.fixture
def timeline_dir(tmp_path):
    versions = [
        rule(month, "A", date(2024, month, 1), date(2024, month + 1, 1), *rates)
        for month, rates in enumerate(MONTHLY_RATES, start=1)
    ]
    dates = ["2024-02-29", "2024-03-01", "2024-05-29", "2024-05-30", "9999-12-31"]
    payments = [payment(day, "A", day) for day in dates]
    return write_inputs(tmp_path, custom_pricing=versions, payments=payments)


def write_rate_changes(tmp_path, deltas):
    return write_inputs(tmp_path, custom_pricing=build_rate_change_rules(deltas))


@pytest.mark.parametrize(
    ("exact", "months"), [(False, [3, 4, 6]), (True, [3, 4, 6, 7])]
)
def test_change_events(spark, timeline_dir, exact, months):
    events = changes.detect_pricing_changes(spark, timeline_dir, exact=exact).collect()
    assert [event.pricing_updated_at.month for event in events] == months


def test_zero_to_null_rate_change_is_noop(spark, timeline_dir):
    unchanged = quality.qc_noop_changes(spark, timeline_dir).collect()
    assert [row.starts_at.month for row in unchanged] == [2, 5]


def test_changes_as_of_date_is_inclusive(spark, timeline_dir):
    events = changes.pricing_changes_as_of(
        spark, timeline_dir, date(2024, 4, 1)
    ).collect()
    assert [event.pricing_updated_at.month for event in events] == [3, 4]


def test_features_use_90_day_lookback_without_lookahead(spark, timeline_dir):
    rows = changes.change_features(spark, timeline_dir).collect()
    assert {
        row.payment_id: (row.days_since_change, row.changes_90d) for row in rows
    } == {
        "2024-02-29": (None, 0),
        "2024-03-01": (0, 1),
        "2024-05-29": (58, 2),
        "2024-05-30": (59, 1),
        "9999-12-31": ((date.max - date(2024, 6, 1)).days, 0),
    }


def test_delta_of_exactly_three_sigma_is_not_an_outlier(spark, tmp_path):
    input_dir = write_rate_changes(tmp_path, ["0"] * 17 + ["0.0007", "-0.0007"])
    assert changes.change_alerts(spark, input_dir).count() == 0
    alerts = changes.change_alerts(
        spark, input_dir, max_sigmas=Decimal("2.999")
    ).collect()
    assert [(alert.outlier, alert.too_large) for alert in alerts] == [(True, False)] * 2


def test_alert_thresholds_are_configurable(spark, timeline_dir):
    alerts_df = changes.change_alerts(
        spark,
        timeline_dir,
        max_fixed_delta=Decimal("0.15"),
        max_changes=1,
        within_days=32,
    )
    flags = {
        a.pricing_updated_at.month: (a.too_large, a.too_frequent)
        for a in alerts_df.collect()
    }
    assert flags == {4: (False, True), 6: (True, False)}


def test_extreme_outlier_does_not_mask_smaller_outliers(spark, tmp_path):
    input_dir = write_rate_changes(
        tmp_path, ["0.0001", "-0.0001"] * 20 + ["0.01", "1", "100"]
    )
    outliers = changes.robust_change_outliers(spark, input_dir).collect()
    assert {row.variable_delta: row.found_in_round for row in outliers} == {
        100: 1,
        1: 2,
        Decimal("0.01"): 3,
    }


def test_renewals_exclude_contract_start_and_clamp_leap_day(spark, tmp_path):
    start = date(2020, 2, 29)
    dates = [
        start - timedelta(1),
        start,
        date(2021, 3, 7),
        date(2021, 3, 8),
        date(2024, 3, 7),
    ]
    input_dir = write_inputs(
        tmp_path,
        custom_pricing=[
            rule(n, "A", day, None, Decimal(n), "0") for n, day in enumerate(dates)
        ],
        customer_contracts=[{"customer_id": "A", "contract_start": start}],
    )
    buckets = changes.changes_near_renewal(spark, input_dir).collect()
    assert {row.bucket: row.n_changes for row in buckets} == {
        "91+": 1,
        "0-7": 2,
        "8-30": 1,
    }
