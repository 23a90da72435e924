"""Anomaly scoring for price changes, based on customer metrics before and after each change."""

from pyspark.sql import DataFrame

from feeline.frames import extend, project, summarize, union_all
from feeline.functions.statistics import proportion_z_score
from feeline.operators.change_effects import aggregate_before_after, settled_checkouts
from feeline.operators.columns import CHANGE_COLUMNS
from feeline.sources.scratch import stage_to_parquet

# The adverse component of each z-score. Volume is two-sided: both spikes and drops count.
_ADVERSE_SCORES = {
    "fraud": "greatest(fraud_score, 0)",
    "refunds": "greatest(refund_score, 0)",
    "volume": "coalesce(abs(volume_score), 0)",
    "margin": "greatest(-margin_score, 0)",
}
# Expected relative drift in volume and margin under normal conditions. Without this allowance,
# even a small change would be statistically significant for a large customer.
_NORMAL_DRIFT = 0.1


def score_changes(
    changes: DataFrame,
    costed_payments: DataFrame,
    checkouts: DataFrame,
    days: int = 30,
    threshold: float = 4.0,
) -> DataFrame:
    """Score each change by comparing the ``days`` before and after it, across the customer's methods.

    Each of the four signals is a z-score, or null if there is no data to compare. ``n_signals``
    counts the non-null signals. ``anomaly_score`` is the L2 norm of their adverse components,
    ``main_signal`` names the largest component, and ``is_anomaly`` flags scores above
    ``threshold``. All three are null if every signal is null.
    """
    daily_metrics = stage_to_parquet(
        _aggregate_daily_metrics(costed_payments, checkouts)
    )
    market_sales = summarize(daily_metrics, ["day"], market="sum(sales)")
    changes_with_market = aggregate_before_after(changes, market_sales, days, keys=())
    scored = project(
        aggregate_before_after(
            changes_with_market, daily_metrics, days, ["customer_id"]
        ),
        *CHANGE_COLUMNS,
        "n_payments_before",
        "n_payments_after",
        "n_checkouts_before",
        "n_checkouts_after",
        fraud_score=proportion_z_score(
            "frauds_before", "n_checkouts_before", "frauds_after", "n_checkouts_after"
        ),
        refund_score=proportion_z_score(
            "refunds_before", "n_payments_before", "refunds_after", "n_payments_after"
        ),
        volume_score=_volume_score(),
        margin_score=_margin_score(),
    )
    l2_norm = (
        f"sqrt({' + '.join(f'pow({score}, 2)' for score in _ADVERSE_SCORES.values())})"
    )
    score_structs = ", ".join(
        f"({score} AS size, '{name}' AS name)"
        for name, score in _ADVERSE_SCORES.items()
    )
    n_signals = "size(array_compact(array(fraud_score, refund_score, volume_score, margin_score)))"
    return extend(
        extend(
            scored,
            n_signals=n_signals,
            anomaly_score=f"IF({n_signals} > 0, {l2_norm}, NULL)",
        ),
        main_signal=f"IF(anomaly_score > 0, greatest({score_structs}).name, NULL)",
        is_anomaly=f"anomaly_score > {threshold}",
    )


def _aggregate_daily_metrics(
    costed_payments: DataFrame, checkouts: DataFrame
) -> DataFrame:
    payments = project(
        costed_payments,
        "customer_id",
        "total_volume",
        day="payment_date",
        is_payment="true",
        sale="greatest(total_volume, 0)",
        margin="IF(total_volume > 0, total_fee - cost, NULL)",
    )
    attempts = project(
        settled_checkouts(checkouts), "customer_id", "outcome", day="checkout_date"
    )
    return summarize(
        union_all([payments, attempts]),
        ["customer_id", "day"],
        n_payments="count(is_payment)",
        refunds="count_if(total_volume < 0)",
        sales="sum(sale)",
        sales_squared="sum(pow(sale, 2))",
        n_costed="count(margin)",
        margin="sum(margin)",
        margin_squared="sum(pow(margin, 2))",
        n_checkouts="count(outcome)",
        frauds="count_if(outcome = 'fraud')",
    )


def _volume_score() -> str:
    """Build the z-score expression for the shift in sales volume relative to the market.

    Under the null hypothesis, a sale falls in the after period with probability equal to that
    period's share of market sales. This also controls for seasonality and incomplete periods.
    """
    share = "try_divide(double(market_after), double(market_before + market_after))"
    sales = "double(sales_before + sales_after)"
    bernoulli_variance = f"{share} * (1 - {share})"
    sampling_variance = (
        f"{bernoulli_variance} * (sales_squared_before + sales_squared_after)"
    )
    variance = f"{sampling_variance} + pow({_NORMAL_DRIFT} * {bernoulli_variance} * {sales}, 2)"
    return f"IF({variance} > 0, (sales_after - {share} * {sales}) / sqrt({variance}), NULL)"


def _margin_score() -> str:
    """Build the z-score expression for the shift in mean margin per sale, under a permutation null.

    The variance is computed over both periods combined. One sale per period is therefore enough
    for a score, but with n sales the score cannot exceed sqrt(n - 1), however large the shift.
    """
    mean_before, mean_after = (
        f"try_divide(double(margin_{p}), n_costed_{p})" for p in ("before", "after")
    )
    n = "(n_costed_before + n_costed_after)"
    margin = "double(margin_before + margin_after)"
    sum_of_squares = f"greatest(margin_squared_before + margin_squared_after - pow({margin}, 2) / {n}, 0)"
    sampling_variance = (
        f"{sum_of_squares} / ({n} - 1) * (1 / n_costed_before + 1 / n_costed_after)"
    )
    drift = f"{_NORMAL_DRIFT} * greatest(abs({mean_before}), abs({mean_after}))"
    score = f"coalesce(try_divide({mean_after} - {mean_before}, sqrt({sampling_variance} + pow({drift}, 2))), 0)"
    return f"IF(least(n_costed_before, n_costed_after) > 0, {score}, NULL)"
