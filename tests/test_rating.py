"""Test payment rating against hand-calculated expected results."""

from collections import Counter
from decimal import Decimal

import pytest

from feeline.plans import finance, quality, rating
from tests.tables import payment, rule, write_inputs

CUSTOM_RULES = [
    rule(1, "A", "2024-01-01", "2024-02-01", "0.10", "0.010"),
    rule(2, "B", "2024-01-01", None, "0.20", "0.020"),
    rule(3, "B", "2024-03-01", "2024-04-01", "0.15", "0.015"),
    rule(4, "C", "2024-01-01", None, None, None),
    rule(5, "D", "2022-01-01", None, "0.05", "0.005"),
]
DEFAULT_RULES = [
    rule(1, None, "2023-01-01", None, "0.30", "0.029"),
    rule(2, None, "2024-01-01", "2024-01-31", "0.50", "0.005", method="bank"),
    rule(3, None, "2024-02-01", None, "0.50", "0.006", method="bank"),
]
# Each case is a payment followed by its expected fixed, variable and total fees.
CASES = [
    (payment("custom beats default", "A", "2024-01-15"), "0.10", "1.00", "1.10"),
    (payment("default after expiry", "A", "2024-02-15"), "0.30", "2.90", "3.20"),
    (payment("start is included", "A", "2024-01-01"), "0.10", "1.00", "1.10"),
    (payment("end is excluded", "A", "2024-02-01"), "0.30", "2.90", "3.20"),
    (payment("latest start wins", "B", "2024-03-10", "200"), "0.15", "3.00", "3.15"),
    (payment("older rule resumes", "B", "2024-04-10", "200"), "0.20", "4.00", "4.20"),
    (payment("null rates still win", "C", "2024-01-10"), "0", "0", "0"),
    (payment("source beats start", "D", "2024-01-10"), "0.05", "0.50", "0.55"),
    (payment("one-day hole", "A", "2024-01-31", method="bank"), "0", "0", "0"),
    (payment("null volume", "A", "2024-01-15", None), "0.10", None, None),
    (payment("refund", "A", "2024-01-15", "-50"), "0.10", "-0.50", "-0.40"),
    (
        payment("null customer", None, "2024-01-15", "33.33"),
        "0.30",
        "0.96657",
        "1.26657",
    ),
    (payment("end of time", "A", "9999-12-31"), "0", "0", "0"),
    (payment("shared id", "A", "2024-01-15"), "0.10", "1.00", "1.10"),
    (payment("shared id", "Z", "2024-01-15", "200"), "0.10", "2.00", "2.10"),
    (payment(None, "A", "2024-01-15"), "0", "0", "0"),
]


@pytest.fixture
def cases_dir(tmp_path):
    payments = [case[0] for case in CASES]
    return write_inputs(
        tmp_path,
        payments=payments,
        custom_pricing=CUSTOM_RULES,
        default_pricing=DEFAULT_RULES,
    )


def collect_column_by_payment_id(df, column):
    return {row.payment_id: row[column] for row in df.collect()}


def test_rate_payments_returns_expected_fees(spark, cases_dir):
    actual = rating.rate_payments(spark, cases_dir).drop("total_volume").collect()
    expected = [
        (p["payment_id"], *(fee and Decimal(fee) for fee in fees)) for p, *fees in CASES
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_unique_ids_option_rates_each_row_independently(spark, cases_dir):
    fees_df = rating.rate_payments(spark, cases_dir, unique_ids=True)
    duplicate_id_rows = fees_df.filter("payment_id = 'shared id'").collect()
    assert {row.total_fee for row in duplicate_id_rows} == {
        Decimal("1.10"),
        Decimal("6.10"),
    }


@pytest.mark.parametrize(
    ("check", "flagged"),
    [
        (quality.qc_unpriced_payments, ["one-day hole", "end of time", None]),
        (quality.qc_multiple_matches, ["latest start wins", "shared id", "shared id"]),
        (quality.qc_negative_fees, ["refund"]),
    ],
)
def test_quality_checks_flag_expected_payments(spark, cases_dir, check, flagged):
    assert Counter(
        row.payment_id for row in check(spark, cases_dir).collect()
    ) == Counter(flagged)


@pytest.mark.parametrize(
    ("zone", "days"),
    [("America/New_York", [14, 15, 14, 15]), ("Asia/Tokyo", [15, 15, 15, 15])],
)
def test_billing_date_rolls_over_at_local_midnight(spark, tmp_path, zone, days):
    winter_timestamps = ["2024-01-15T04:59:59.999999", "2024-01-15T05:00"]
    timestamps = [*winter_timestamps, "2024-07-15T03:59", "2024-07-15T04:00"]
    payments = [
        payment(timestamp, "A", None, paid_at=timestamp) for timestamp in timestamps
    ]
    rated_df = rating.rate_timestamped_payments(
        spark, write_inputs(tmp_path, payments=payments), zone
    )
    billing_dates = collect_column_by_payment_id(rated_df, "billing_date")
    assert [billing_dates[timestamp].day for timestamp in timestamps] == days


def test_rejects_malformed_time_zone(spark, cases_dir):
    with pytest.raises(ValueError, match="not a time zone"):
        rating.rate_timestamped_payments(spark, cases_dir, "UTC') --")


def test_tiers_use_only_strictly_earlier_volume_in_same_month(spark, tmp_path):
    payments = [
        payment("first", "A", "2024-01-01", "60"),
        payment("tied 1", "A", "2024-01-02", "20", paid_at="2024-01-02T09:00"),
        payment("tied 2", "A", "2024-01-02", "20", paid_at="2024-01-02T09:00"),
        payment("no time", "A", "2024-01-02", "10"),
        payment("new month", "A", "2024-02-01", "10"),
    ]
    tiers = [
        {
            "tier_id": 1,
            "payment_method_id": "card",
            "tier": 2,
            "lo": "100",
            "variable_rate": "0.5",
        }
    ]
    rated_df = rating.rate_tiered(
        spark, write_inputs(tmp_path, payments=payments, volume_tiers=tiers)
    )
    assert {
        r.payment_id: (r.prior_volume, r.tier, r.total_fee) for r in rated_df.collect()
    } == {
        "first": (0, None, 0),
        "tied 1": (60, None, 0),
        "tied 2": (60, None, 0),
        "no time": (100, 2, 5),
        "new month": (0, None, 0),
    }


def test_fee_cap_overrides_higher_minimum_fee(spark, tmp_path):
    custom_rules = [
        rule(1, "A", "2024-01-01", None, "1", "0", min_fee="5", max_fee="3")
    ]
    payments = [
        payment("bounded", "A", "2024-01-02"),
        payment("unknown", "A", "2024-01-02", None),
    ]
    input_dir = write_inputs(tmp_path, payments=payments, custom_pricing=custom_rules)
    charged_fees = collect_column_by_payment_id(
        rating.rate_with_min_and_cap(spark, input_dir), "charged_fee"
    )
    assert charged_fees == {"bounded": 3, "unknown": None}


def test_fx_conversion_avoids_double_rounding(spark, tmp_path):
    # The third product, 0.004999999999, would reach half a cent if first rounded to nine decimals.
    cases = {
        "half": ("50", "1", "0.01"),
        "negative half": ("-50", "1", "-0.01"),
        "just under": ("49999999.99", "0.000001", "0.00"),
        "huge": ("9999999999999999.99", "9999.999999", "9999999998999999.99"),
    }
    input_dir = write_inputs(
        tmp_path,
        payments=[
            payment(name, "A", "2024-01-02", case[0], currency=name)
            for name, case in cases.items()
        ],
        default_pricing=[rule(1, None, "2024-01-01", None, "0", "0.0001")],
        fx_rates=[
            {
                "quote_id": quote_id,
                "currency": name,
                "quoted_on": "2020-01-01",
                "fx_rate": case[1],
            }
            for quote_id, (name, case) in enumerate(cases.items())
        ],
    )
    expected = {name: Decimal(case[2]) for name, case in cases.items()}
    assert (
        collect_column_by_payment_id(
            rating.convert_fees_fx(spark, input_dir), "converted_fee"
        )
        == expected
    )
    invoices = finance.monthly_invoices(spark, input_dir).collect()
    assert {row.currency: row.amount_due for row in invoices} == expected
