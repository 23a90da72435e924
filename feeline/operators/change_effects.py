"""Impact analysis for price changes. Changes come from ``changes.dated_changes``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feeline.frames import ROWS_THROUGH_CURRENT, extend, over, project, summarize
from feeline.functions.dates import AFTER_END_OF_TIME
from feeline.functions.money import FEE_TOTAL, VOLUME_TOTAL
from feeline.functions.statistics import correlation
from feeline.operators.columns import CHANGE_COLUMNS, METHOD_KEYS, CUSTOMER_METHOD_KEYS
from feeline.operators.intervals import (
    COARSE_BINS,
    join_point_in_range,
    with_period_totals,
)
from feeline.operators.price_book import RuleSource


def aggregate_before_after(
    changes: DataFrame,
    facts: DataFrame,
    days: int,
    keys: Sequence[str] = CUSTOMER_METHOD_KEYS,
) -> DataFrame:
    """Sum the measures in ``facts`` over the ``days`` before and starting at each change."""
    change_date = "pricing_updated_at"
    periods = {
        "before": (f"date_sub({change_date}, {days})", change_date),
        "after": (change_date, f"date_add({change_date}, {days})"),
    }
    return with_period_totals(changes, facts, keys, periods)


def settled_checkouts(checkouts: DataFrame) -> DataFrame:
    """Return deduplicated checkouts that have a date and an outcome."""
    settled = checkouts.filter("checkout_date IS NOT NULL AND outcome IS NOT NULL")
    return settled.selectExpr(
        "checkout_id", *CUSTOMER_METHOD_KEYS, "checkout_date", "amount", "outcome"
    ).distinct()


def volume_impact(changes: DataFrame, payments: DataFrame, days: int = 90) -> DataFrame:
    """Compute the customer-method pair's payment count and volume before and after each change."""
    facts = project(
        payments,
        *CUSTOMER_METHOD_KEYS,
        day="payment_date",
        n="1",
        volume="total_volume",
    )
    return aggregate_before_after(changes, facts, days).selectExpr(
        *CHANGE_COLUMNS,
        "variable_delta",
        "n_before",
        f"CAST(volume_before AS {VOLUME_TOTAL}) AS volume_before",
        "n_after",
        f"CAST(volume_after AS {VOLUME_TOTAL}) AS volume_after",
    )


def volume_correlation(impact: DataFrame) -> DataFrame:
    """Compute the correlation between variable-rate delta and volume delta for each method."""
    return summarize(
        extend(impact, volume_delta="volume_after - volume_before"),
        METHOD_KEYS,
        n="count(*)",
        corr=correlation("variable_delta", "volume_delta"),
    )


def checkout_impact(
    changes: DataFrame, checkouts: DataFrame, days: int = 30
) -> DataFrame:
    """Compare conversion and fraud before and after each change with checkouts in either window."""
    facts = project(
        settled_checkouts(checkouts),
        *CUSTOMER_METHOD_KEYS,
        day="checkout_date",
        n="1",
        paid="int(outcome = 'paid')",
        fraud="int(outcome = 'fraud')",
    )
    totals = aggregate_before_after(changes.selectExpr(*CHANGE_COLUMNS), facts, days)
    return extend(
        totals.filter("n_before + n_after > 0"),
        conversion_lift="try_divide(paid_after, n_after) - try_divide(paid_before, n_before)",
    )


def fee_impact(changes: DataFrame, payments: DataFrame, custom: DataFrame) -> DataFrame:
    """Compute each change's fee delta against the previous rates, over the payments it priced."""
    source = RuleSource.custom(custom)
    matched_payments = source.join(
        payments.filter("total_volume IS NOT NULL"),
        "payment_date",
        source.segments(()),
        "inner",
    )
    totals = summarize(
        matched_payments,
        [f"{source.prefix}pricing_id AS pricing_id"],
        n="count(*)",
        volume="sum(total_volume)",
    )
    return project(
        changes.join(totals, "pricing_id", "left"),
        *CHANGE_COLUMNS,
        n_payments="coalesce(n, 0)",
        total_volume=f"CAST(coalesce(volume, 0) AS {VOLUME_TOTAL})",
        fee_effect=f"CAST(coalesce(fixed_delta * n + variable_delta * volume, 0) AS {FEE_TOTAL})",
    )


def with_change_history(
    payments: DataFrame, changes: DataFrame, days: int = 90
) -> DataFrame:
    """Add days since the last change and the change count over the last ``days`` to each payment.

    Both are point-in-time metrics per customer and method: changes after the payment date are
    ignored. Their inputs only vary when a change enters or leaves the lookback window, so they
    are precomputed per segment and range-joined to the payments.
    """
    window_events = changes.selectExpr(
        *CUSTOMER_METHOD_KEYS,
        f"stack(2, pricing_updated_at, 1, date_add(pricing_updated_at, {days}), -1) AS (day, step)",
    )
    daily_deltas = summarize(
        window_events,
        [*CUSTOMER_METHOD_KEYS, "day"],
        step="sum(step)",
        changed="bool_or(step > 0)",
    )
    cumulative_window = over(CUSTOMER_METHOD_KEYS, "day", ROWS_THROUGH_CURRENT)
    segments = project(
        daily_deltas,
        *CUSTOMER_METHOD_KEYS,
        valid_from="day",
        valid_to=f"lead(day, 1, {AFTER_END_OF_TIME}) {over(CUSTOMER_METHOD_KEYS, 'day')}",
        last_change=f"max(IF(changed, day, NULL)) {cumulative_window}",
        n_recent=f"sum(step) {cumulative_window}",
    ).filter("valid_from < valid_to")
    return project(
        join_point_in_range(
            payments,
            "payment_date",
            segments,
            CUSTOMER_METHOD_KEYS,
            COARSE_BINS,
            "_then_",
            "left",
        ),
        "payment_id",
        *CUSTOMER_METHOD_KEYS,
        "payment_date",
        "datediff(payment_date, _then_last_change) AS days_since_change",
        f"coalesce(_then_n_recent, 0) AS changes_{days}d",
    )
