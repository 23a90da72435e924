"""Revenue reports over rated payments, as returned by ``rating.rate_rows``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeline.frames import all_not_null, project, summarize
from feeline.functions.dates import month_start
from feeline.functions.money import VOLUME_TOTAL, sum_or_zero
from feeline.operators.columns import METHOD_KEYS, CUSTOMER_METHOD_KEYS
from feeline.sources.scratch import stage_to_parquet

_MONTH = f"{month_start('payment_date')} AS month"
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of percentile_approx is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000
# Below this, a fee with six decimals has at most 15 digits and round-trips through a double.
_EXACT_DOUBLE_LIMIT = 1_000_000_000


def aggregate_monthly_revenue(rated: DataFrame) -> DataFrame:
    """Aggregate payment counts, volume and fee components by customer, method and month."""
    return summarize(
        rated,
        [*CUSTOMER_METHOD_KEYS, _MONTH],
        n_payments="count(*)",
        n_unpriced="count_if(priority_id IS NULL)",
        total_volume=sum_or_zero("total_volume", VOLUME_TOTAL),
        total_fixed_fee=sum_or_zero("total_fixed_fee", "DECIMAL(20,4)"),
        total_variable_fee=sum_or_zero("total_variable_fee"),
        total_fee=sum_or_zero("total_fee"),
    )


def aggregate_daily_revenue(rated: DataFrame) -> DataFrame:
    """Aggregate payment counts, volume and fees by payment date and method."""
    return summarize(
        rated,
        ["payment_date", *METHOD_KEYS],
        n_payments="count(*)",
        n_unpriced="count_if(priority_id IS NULL)",
        total_volume=sum_or_zero("total_volume", VOLUME_TOTAL),
        total_fee=sum_or_zero("total_fee"),
    )


def build_revenue_cube(rated: DataFrame) -> DataFrame:
    """Compute revenue and take rate by month, method and pricing source, with all subtotals.

    ``level`` is the grouping id bitmask: 4, 2 and 1 respectively for each rolled-up dimension.
    The cube runs on pre-aggregated totals to avoid expanding each payment into eight rows.
    """
    sum_aggs = {
        "total_volume": sum_or_zero("total_volume", VOLUME_TOTAL),
        "total_fee": sum_or_zero("total_fee"),
    }
    pre_aggregated = summarize(
        rated,
        [_MONTH, *METHOD_KEYS, "priority_name"],
        n_payments="count(*)",
        **sum_aggs,
    )
    dimensions = ("month", *METHOD_KEYS, "priority_name")
    measures = {
        "level": "int(grouping_id())",
        "n_payments": "sum(n_payments)",
        **sum_aggs,
    }
    cube = pre_aggregated.cube(*dimensions).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in measures.items())
    )
    return project(
        cube,
        "level",
        *dimensions,
        "n_payments",
        *sum_aggs,
        take_rate="try_divide(double(total_fee), double(total_volume))",
    )


def compute_margins(payments_with_costs: DataFrame) -> DataFrame:
    """Compute fees minus processing cost by customer and month, for payments with a known cost."""
    return summarize(
        payments_with_costs,
        ["customer_id", _MONTH],
        n_payments="count(*)",
        n_uncosted="count_if(cost IS NULL)",
        revenue=sum_or_zero("IF(cost IS NULL, NULL, total_fee)"),
        cost=sum_or_zero("cost"),
        margin=f"{sum_or_zero('IF(cost IS NULL, NULL, total_fee)')} - {sum_or_zero('cost')}",
        n_losses="count_if(total_fee < cost)",
    )


def build_revenue_bridge(rated: DataFrame, year: int) -> DataFrame:
    """Decompose each method's year-over-year fee growth into four additive effects.

    Customers who used the method in only one year are new or lost. For retained customers, the
    volume effect is their change in volume at the prior year's take rate, and the price effect is
    the remainder.
    """
    sales = rated.filter(all_not_null(*CUSTOMER_METHOD_KEYS)).filter(
        f"total_volume > 0 AND payment_date BETWEEN make_date({year - 1}, 1, 1)"
        f" AND make_date({year}, 12, 31)"
    )
    yearly_aggs = {
        f"{name}_{period}": f"sum({column}) FILTER (WHERE year(payment_date) = {period_year})"
        for name, column in (("volume", "total_volume"), ("fee", "total_fee"))
        for period, period_year in (("before", year - 1), ("after", year))
    }
    prior_take_rate = "double(fee_before) / double(volume_before)"
    volume_effect = f"double(volume_after - volume_before) * {prior_take_rate}"
    return summarize(
        summarize(sales, CUSTOMER_METHOD_KEYS, **yearly_aggs),
        METHOD_KEYS,
        fee_before=sum_or_zero("fee_before"),
        fee_after=sum_or_zero("fee_after"),
        new_effect=sum_or_zero("IF(fee_before IS NULL, fee_after, NULL)"),
        lost_effect=sum_or_zero("IF(fee_after IS NULL, -fee_before, NULL)"),
        volume_effect=sum_or_zero(volume_effect, "DOUBLE"),
        price_effect=sum_or_zero(
            f"double(fee_after - fee_before) - {volume_effect}", "DOUBLE"
        ),
    )


def estimate_fee_quantiles(rated: DataFrame) -> DataFrame:
    """Estimate median and tail fees by method and month. Each estimate is an observed fee."""
    group_keys = [*METHOD_KEYS, "month"]
    fees = project(
        rated.filter("priority_id IS NOT NULL AND total_volume IS NOT NULL"),
        *METHOD_KEYS,
        _MONTH,
        "total_fee",
    )
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    approx_quantiles = summarize(
        fees,
        group_keys,
        n="count(*)",
        found=f"percentile_approx(total_fee, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    quantile_exprs = {name: f"found[{index}]" for index, name in enumerate(_QUANTILES)}
    estimates = stage_to_parquet(
        project(approx_quantiles, *group_keys, "n", **quantile_exprs)
    )

    # percentile_approx uses doubles. Snap estimates that may have lost precision to the nearest fee.
    exceeds_precision = " OR ".join(
        f"abs({name}) >= {_EXACT_DOUBLE_LIMIT}" for name in _QUANTILES
    )
    if estimates.filter(exceeds_precision).isEmpty():
        return estimates
    nearest_fee_aggs = {
        name: f"min_by(total_fee, struct(abs(total_fee - {name}), total_fee))"
        for name in _QUANTILES
    }
    corrected = summarize(
        fees.join(estimates.filter(exceeds_precision), group_keys),
        [*group_keys, "n"],
        **nearest_fee_aggs,
    )
    return estimates.filter(f"NOT ({exceeds_precision})").unionByName(corrected)
