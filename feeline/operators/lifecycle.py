"""Customer lifecycle metrics derived from rated payments and contracts."""

from pyspark.sql import DataFrame

from feeline.frames import all_not_null, extend, over, project, summarize
from feeline.functions.dates import month_start, calendar_months_between
from feeline.functions.money import sum_or_zero
from feeline.operators.sizes import broadcast_if_small

_IS_CUSTOM_PRICING = "priority_name = 'custom_pricing'"
# 2**13 registers give a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13


def summarize_custom_pricing_conversion(
    rated: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return each customer's first payment date, first custom-priced date and fees until then."""
    customer_days = extend(
        _get_contract_starts(contracts).join(
            _aggregate_by_customer_day(rated), "customer_id", "left"
        ),
        day="IF(payment_date >= contract_start, payment_date, NULL)",
    )
    with_conversion_date = extend(
        customer_days, reached=f"min(IF(custom, day, NULL)) {over(['customer_id'])}"
    )
    before_conversion = "day IS NOT NULL AND coalesce(day < reached, true)"
    return summarize(
        with_conversion_date,
        ["customer_id"],
        first_payment_date="min(day)",
        first_custom_date="min(reached)",
        days_to_custom="min(datediff(reached, contract_start))",
        n_before=f"sum(IF({before_conversion}, n, 0))",
        fee_before=sum_or_zero(f"IF({before_conversion}, fee, NULL)"),
    )


def aggregate_cohorts(rated: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate active customers and fees by contract start month and cohort age in months."""
    contract_starts = _get_contract_starts(contracts)
    cohort_expr = f"{month_start('contract_start')} AS cohort"
    joined = _aggregate_by_customer_day(rated).join(
        broadcast_if_small(contract_starts), "customer_id"
    )
    customer_months = summarize(
        joined.filter("payment_date >= contract_start"),
        [
            "customer_id",
            cohort_expr,
            f"{calendar_months_between('contract_start', 'payment_date')} AS age_months",
        ],
        custom="bool_or(custom)",
        fee="sum(fee)",
    )
    activity = summarize(
        customer_months,
        ["cohort", "age_months"],
        n_active="count(*)",
        n_custom="count_if(custom)",
        total_fee=sum_or_zero("fee"),
    )
    cohort_sizes = summarize(contract_starts, [cohort_expr], cohort_size="count(*)")
    return activity.join(cohort_sizes, "cohort").selectExpr(
        "cohort", "age_months", "cohort_size", "n_active", "n_custom", "total_fee"
    )


def estimate_active_customers(rated: DataFrame, days: int = 30) -> DataFrame:
    """Count payments and approximate distinct customers over a trailing window of ``days``.

    Returns one row per payment date and pricing source. Daily HyperLogLog sketches are merged
    over the window, so each payment is aggregated into only one group.
    """
    group_keys = ["payment_date", "priority_name"]
    # Hash the ids because the sketch ignores empty strings.
    daily = summarize(
        rated.filter(all_not_null("customer_id", "payment_date")),
        group_keys,
        n="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(customer_id), {_HLL_LG_CONFIG_K})",
    )
    trailing_window = over(
        ["priority_name"],
        "unix_date(payment_date)",
        f"RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW",
    )
    return project(
        daily,
        *group_keys,
        n_payments=f"sum(n) {trailing_window}",
        n_customers=f"hll_sketch_estimate(hll_union_agg(sketch) {trailing_window})",
    )


def _aggregate_by_customer_day(rated: DataFrame) -> DataFrame:
    """Pre-aggregate by customer and day so that high-volume customers do not skew joins."""
    return summarize(
        rated,
        ["customer_id", "payment_date"],
        n="count(*)",
        fee="sum(total_fee)",
        custom=f"bool_or({_IS_CUSTOM_PRICING})",
    )


def _get_contract_starts(contracts: DataFrame) -> DataFrame:
    return contracts.filter("contract_start IS NOT NULL").selectExpr(
        "customer_id", "contract_start"
    )
