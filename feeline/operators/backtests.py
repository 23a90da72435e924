"""Backtests of alternative pricing on historical payments, and price elasticity estimates."""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from feeline.frames import (
    ROWS_THROUGH_CURRENT,
    all_not_null,
    extend,
    over,
    project,
    summarize,
    union_all,
)
from feeline.functions.dates import date_literal, month_start
from feeline.functions.money import (
    FEE_TOTAL,
    VOLUME_TOTAL,
    clamp_fee,
    decimal_literal,
    fee,
    zero_if_null,
    rate_delta,
    sum_or_zero,
)
from feeline.functions.statistics import has_multiple_values
from feeline.operators.calendars import effective_price_changes
from feeline.operators.columns import (
    FEE_BOUND_COLUMNS,
    METHOD_KEYS,
    CUSTOMER_METHOD_KEYS,
    RATE_COLUMNS,
)
from feeline.operators.price_book import PriceBook, RuleSource
from feeline.operators.rating import rate_rows
from feeline.sources.scratch import stage_to_parquet

# (custom shift, default shift) pairs, added to every custom and default variable rate respectively.
type Scenarios = Sequence[tuple[Decimal, Decimal]]

# Candidate rates range from 0 to 1 in steps of 0.0001.
_RATE_STEPS = 10_000
_RATE_STEP = "0.0001BD"


def compute_discounts(
    payments: DataFrame, custom: DataFrame, default: DataFrame
) -> DataFrame:
    """Compare each customer's fees under custom pricing with its fees under default pricing.

    Only payments that match both a custom and a default rule are included.
    """
    custom_source = RuleSource.custom(custom)
    default_source = RuleSource.default(default)
    matched = payments.filter("total_volume IS NOT NULL")
    for source in (custom_source, default_source):
        matched = source.join(matched, "payment_date", source.segments(), "inner")
    custom_fee, list_fee = (
        fee(f"{source.prefix}fixed_rate", f"{source.prefix}variable_rate")
        for source in (custom_source, default_source)
    )
    return summarize(
        project(matched, "customer_id", paid=custom_fee, listed=list_fee),
        ["customer_id"],
        n_payments="count(*)",
        custom_fee=sum_or_zero("paid"),
        list_fee=sum_or_zero("listed"),
        discount=f"{sum_or_zero('listed')} - {sum_or_zero('paid')}",
        n_above_list="count_if(paid > listed)",
    )


def upcoming_price_changes(
    payments: DataFrame, custom: DataFrame, default: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Return the price changes scheduled in the ``days`` after ``as_of`` under the current rules.

    Covers every customer and method with a payment or a rule. Rule expirations and default price
    changes are included along with new custom rules, so a promotion appears as two changes.
    ``fee_delta`` is the fee impact of applying the change to that customer and method's payments
    in the ``days`` ending on ``as_of``, or 0 if there were none.
    """
    start_date = date_literal(as_of - timedelta(days - 1))
    end_date = date_literal(as_of)
    recent_volume = (
        f"IF(payment_date BETWEEN {start_date} AND {end_date}, total_volume, NULL)"
    )
    combined = union_all(
        [
            project(payments, *CUSTOMER_METHOD_KEYS, recent=recent_volume),
            custom.selectExpr(*CUSTOMER_METHOD_KEYS),
        ]
    )
    activity = stage_to_parquet(
        summarize(
            combined.filter(all_not_null(*CUSTOMER_METHOD_KEYS)),
            CUSTOMER_METHOD_KEYS,
            n_payments="count(recent)",
            total_volume=sum_or_zero("recent", VOLUME_TOTAL),
        )
    )
    changes = effective_price_changes(
        activity.select(*CUSTOMER_METHOD_KEYS),
        custom,
        default,
        as_of,
        as_of + timedelta(days),
    )
    fixed_delta, variable_delta = (
        rate_delta(f"new_{rate}", f"old_{rate}") for rate in RATE_COLUMNS
    )
    return extend(
        changes.join(activity, list(CUSTOMER_METHOD_KEYS)),
        fee_delta=f"CAST({fixed_delta} * n_payments + {variable_delta} * total_volume AS {FEE_TOTAL})",
    )


def simulate_margins(costed_payments: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Compute the historical margin and number of unprofitable customers per scenario and method.

    ``costed_payments`` must include each payment's rule, fee bounds and cost. Scenarios are
    aggregated as separate columns in a single pass, to avoid duplicating payments per scenario.
    """
    if not scenarios:
        raise ValueError("need at least one scenario")
    revenues, stack_rows = {}, []
    for index, shifts in enumerate(dict.fromkeys(map(tuple, scenarios))):
        custom_shift, default_shift = (
            f"CAST({decimal_literal(shift)} AS DECIMAL(10,4))" for shift in shifts
        )
        shift = f"IF(priority_name = 'custom_pricing', {custom_shift}, {default_shift})"
        charge = clamp_fee(fee(variable=f"{zero_if_null('variable_rate')} + {shift}"))
        revenues[f"revenue_{index}"] = sum_or_zero(charge)
        stack_rows.append(f"{custom_shift}, {default_shift}, revenue_{index}")
    valid_payments = costed_payments.filter(all_not_null("priority_id", "cost"))
    customer_totals = summarize(
        valid_payments,
        CUSTOMER_METHOD_KEYS,
        n="count(*)",
        cost=sum_or_zero("cost"),
        **revenues,
    )
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    return summarize(
        customer_totals.selectExpr(
            "*", f"{unpivot_expr} AS (custom_shift, default_shift, revenue)"
        ),
        ["custom_shift", "default_shift", *METHOD_KEYS],
        n_payments="sum(n)",
        revenue=sum_or_zero("revenue"),
        cost=sum_or_zero("cost"),
        margin=f"{sum_or_zero('revenue')} - {sum_or_zero('cost')}",
        n_loss_customers="count_if(customer_id IS NOT NULL AND revenue < cost)",
    )


def revenue_neutral_rates(payments: DataFrame, price_book: PriceBook) -> DataFrame:
    """Find the lowest flat variable rate per method that earns at least the historical revenue.

    Fixed rates, minimum fees and caps are unchanged. A payment's charge is piecewise linear in the
    rate: flat at its minimum, then increasing, then flat at its cap. Aggregating the two breakpoints
    over all payments gives the exact revenue at every candidate rate in one pass, with no search.
    """
    rated_payments = rate_rows(
        payments.filter("total_volume > 0"), price_book, terms=FEE_BOUND_COLUMNS
    )
    breakpoints = summarize(
        _charge_breakpoints(rated_payments.filter("priority_id IS NOT NULL")),
        [*METHOD_KEYS, "step"],
        **{name: f"sum({name})" for name in ("base", "slope", "n", "actual")},
    )
    running_window = over(METHOD_KEYS, "step", ROWS_THROUGH_CURRENT)
    method_window = over(METHOD_KEYS)
    linear_segments = project(
        breakpoints,
        *METHOD_KEYS,
        "step",
        next_step=f"lead(step, 1, {_RATE_STEPS + 1}) {over(METHOD_KEYS, 'step')}",
        base=f"sum(base) {running_window}",
        slope=f"sum(slope) {running_window}",
        n_payments=f"sum(n) {method_window}",
        actual_fee=f"sum(actual) {method_window}",
    )
    rate_grid = extend(linear_segments, step="explode(sequence(step, next_step - 1))")
    rate = f"CAST(step * {_RATE_STEP} AS DECIMAL(10,4))"
    revenue = f"CAST(base + slope * {rate} AS {FEE_TOTAL})"
    return summarize(
        rate_grid,
        [*METHOD_KEYS, "n_payments", "actual_fee"],
        neutral_rate=f"min({rate}) FILTER (WHERE {revenue} >= actual_fee)",
        neutral_fee=f"min({revenue}) FILTER (WHERE {revenue} >= actual_fee)",
    )


def _charge_breakpoints(rated_payments: DataFrame) -> DataFrame:
    """Return the rate steps where the coefficients of each charge, ``base + slope * rate``, change."""

    def first_step_reaching(target_fee: str) -> str:
        fee_per_step = f"(total_volume * {_RATE_STEP})"
        steps = (
            f"({target_fee} - fixed + {fee_per_step} - 0.000001BD) div {fee_per_step}"
        )
        return f"""
            CASE WHEN {target_fee} <= fixed THEN 0
                 WHEN {target_fee} <= fixed + total_volume THEN int({steps}) END
        """

    fee_terms = project(
        rated_payments,
        *METHOD_KEYS,
        "total_volume",
        "max_fee",
        charged=clamp_fee("total_fee"),
        fixed=zero_if_null("fixed_rate"),
        resting=clamp_fee(zero_if_null("fixed_rate")),
    )
    breakpoints = f"""
        inline(array(
            (0 AS step, resting AS base, 0 AS slope, 1 AS n, charged AS actual),
            ({first_step_reaching("resting")} AS step,
                fixed - resting AS base, total_volume AS slope, 0 AS n, 0 AS actual),
            ({first_step_reaching("max_fee")} AS step,
                max_fee - fixed AS base, -total_volume AS slope, 0 AS n, 0 AS actual)))
    """
    return fee_terms.selectExpr(*METHOD_KEYS, breakpoints).filter("step IS NOT NULL")


def estimate_elasticities(payments: DataFrame, price_book: PriceBook) -> DataFrame:
    """Regress log monthly volume on log variable rate per method, with customer fixed effects.

    Each month uses the rate in effect on the 15th. Demeaning within each customer is equivalent to
    fitting a per-customer intercept, and avoids building a design matrix.
    """
    monthly_volumes = summarize(
        payments.filter("total_volume > 0").filter(
            all_not_null(*CUSTOMER_METHOD_KEYS, "payment_date")
        ),
        [
            *CUSTOMER_METHOD_KEYS,
            f"date_add({month_start('payment_date')}, 14) AS mid_month",
        ],
        volume="sum(total_volume)",
    )
    priced_months = price_book.expecting(payments).attach(
        monthly_volumes, "mid_month", ["variable_rate"]
    )
    regression_args = "ln(volume), ln(variable_rate)"
    customer_stats = summarize(
        priced_months.filter("variable_rate > 0"),
        CUSTOMER_METHOD_KEYS,
        n="count(*)",
        xy=f"IF({has_multiple_values('variable_rate')}, regr_sxy({regression_args}), NULL)",
        xx=f"IF({has_multiple_values('variable_rate')}, regr_sxx({regression_args}), NULL)",
    )
    return summarize(
        customer_stats,
        METHOD_KEYS,
        n_observations="sum(n)",
        n_customers="count(*)",
        elasticity="try_divide(sum(xy), sum(xx))",
    )
