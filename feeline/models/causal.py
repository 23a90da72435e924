"""Matched difference-in-differences estimates of how price increases affect volume and conversion.

An episode is four consecutive months for one customer and payment method:

1. a qualifying month with a sale, so that selection does not depend on the months being compared;
2. the *before* month;
3. the treatment month, in which the price may increase, excluded from the comparison;
4. the *after* month.

The effective price, custom or default, is sampled on the first and last day of the before and after
months. An episode is *treated* if the price was constant within both months and increased between
them, and a *control* if it was constant throughout. Each treated episode is matched to controls with
the same method, customer segment, pricing source and calendar months, which controls for
seasonality and trends.

The estimate covers only customers retained through the end of the episode. Customers about to churn
may no longer be repriced, so using them as controls would mask the harm of an increase. The result
reports how many treated episodes were excluded, for this or any other reason.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame

from feeline.frames import all_not_null, extend, over, project, summarize, union_all
from feeline.functions.dates import month_start
from feeline.operators.change_effects import settled_checkouts
from feeline.operators.columns import METHOD_KEYS, CUSTOMER_METHOD_KEYS, RATE_COLUMNS
from feeline.operators.price_book import PriceBook
from feeline.operators.sizes import broadcast_if_small
from feeline.sources.scratch import stage_to_parquet

_MONTH_OFFSETS = {"before": 1, "after": 3}
_STRATUM = ("outcome", *METHOD_KEYS, "segment", "priced_by", "month")
_EXCLUSION_REASONS = ("departed", "unmeasured", "unmatched")
# The control variance cannot be estimated from a single control.
_MIN_CONTROLS = 2
# Episodes with more sales in the qualifying month are less noisy and get a higher weight. The weight
# saturates around this sales count, so that no large customer dominates the estimate.
_MIN_STABLE_SALES = 20


def build_episodes(
    payments: DataFrame,
    checkouts: DataFrame,
    contracts: DataFrame,
    price_book: PriceBook,
) -> DataFrame:
    """Return one row per treated or control episode and ``outcome``, with the outcome's ``change``.

    For 'volume', the change is the midpoint growth rate between the two months: close to the usual
    growth rate for small changes, and bounded by -2 and 2 even when a month has no sales. For
    'conversion', it is the difference in the share of checkouts paid. It is null if it cannot be
    measured. ``departed`` flags customers who churned before the end of the episode.
    """
    months = stage_to_parquet(_qualifying_months(payments, checkouts))
    customers = broadcast_if_small(
        contracts.selectExpr("customer_id", "segment", "closed_on")
    )
    episodes = months.join(
        _assign_treatment(months, price_book), [*CUSTOMER_METHOD_KEYS, "month"]
    )
    enriched = episodes.join(customers, "customer_id", "left")
    episode_end = f"last_day(add_months(month, {_MONTH_OFFSETS['after']}))"
    outcomes = """
        stack(2,
            'volume', 2 * try_divide(volume_after - volume_before, volume_after + volume_before),
            'conversion', try_divide(paid_after, n_after) - try_divide(paid_before, n_before))
        AS (outcome, change)
    """
    return enriched.selectExpr(
        *CUSTOMER_METHOD_KEYS,
        "coalesce(segment, 'unknown') AS segment",
        "month",
        "priced_by",
        "treated",
        "variable_rate_move",
        f"n_sales / (n_sales + {_MIN_STABLE_SALES}) AS weight",
        "volume_after > 0 AS still_selling",
        f"coalesce(closed_on <= {episode_end}, false) AS departed",
        outcomes,
    )


def _qualifying_months(payments: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Return the months with a sale per customer and method, with their before and after metrics."""
    sales = project(
        payments.filter("total_volume > 0"),
        *CUSTOMER_METHOD_KEYS,
        day="payment_date",
        volume="total_volume",
    )
    attempts = project(
        settled_checkouts(checkouts),
        *CUSTOMER_METHOD_KEYS,
        "outcome",
        day="checkout_date",
    )
    monthly = summarize(
        union_all([sales, attempts]).filter(all_not_null(*CUSTOMER_METHOD_KEYS, "day")),
        [*CUSTOMER_METHOD_KEYS, f"{month_start('day')} AS month"],
        volume="double(sum(volume))",
        n_sales="count(volume)",
        n="count(outcome)",
        paid="count_if(outcome = 'paid')",
    )

    def metric_at_offset(metric: str, offset: int) -> str:
        frame = f"RANGE BETWEEN {offset} FOLLOWING AND {offset} FOLLOWING"
        return f"coalesce(sum({metric}) {over(CUSTOMER_METHOD_KEYS, '12 * year(month) + month(month)', frame)}, 0)"

    metrics = {
        f"{metric}_{period}": metric_at_offset(metric, offset)
        for period, offset in _MONTH_OFFSETS.items()
        for metric in ("volume", "n", "paid")
    }
    return project(
        monthly, *CUSTOMER_METHOD_KEYS, "month", "n_sales", **metrics
    ).filter("n_sales > 0")


def _assign_treatment(months: DataFrame, price_book: PriceBook) -> DataFrame:
    """Label episodes as treated (price increased) or control (price unchanged) and drop the rest."""
    sample_dates = ", ".join(
        f"add_months(month, {offset}), last_day(add_months(month, {offset}))"
        for offset in _MONTH_OFFSETS.values()
    )
    sampled_rates = price_book.attach(
        months.selectExpr(
            *CUSTOMER_METHOD_KEYS,
            "month",
            f"posexplode(array({sample_dates})) AS (reading, day)",
        ),
        "day",
    )

    def stable_rate(rate: str, start_index: int) -> str:
        """Return the month's rate if it is the same on the first and last day, otherwise null."""
        opening, closing = (
            f"max({rate}) FILTER (WHERE reading = {i})"
            for i in (start_index, start_index + 1)
        )
        return f"IF({opening} = {closing}, {opening}, NULL)"

    rate_changes = summarize(
        sampled_rates,
        [*CUSTOMER_METHOD_KEYS, "month"],
        priced_by="min_by(priority_name, reading)",
        **{
            f"{rate}_move": f"{stable_rate(rate, 2)} - {stable_rate(rate, 0)}"
            for rate in RATE_COLUMNS
        },
    )
    return project(
        rate_changes.filter("fixed_rate_move >= 0 AND variable_rate_move >= 0"),
        *CUSTOMER_METHOD_KEYS,
        "month",
        "priced_by",
        "variable_rate_move",
        treated="fixed_rate_move > 0 OR variable_rate_move > 0",
    )


def estimate_treatment_effects(
    episodes: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Estimate the weighted average treatment effect on the treated (ATT) per outcome and method.

    Rows with a null ``payment_method_id`` hold the estimate across all methods.

    Standard errors are clustered by customer, because a customer's episodes overlap and are
    correlated. They include the uncertainty in the control means. Confidence intervals use the
    normal approximation and are too narrow when ``n_customers`` is small.

    ``n_treated`` counts the treated episodes in the estimate. Excluded ones are counted by reason:
    the customer churned (``n_departed``), the change could not be measured (``n_unmeasured``), or
    there were no comparable controls (``n_unmatched``). The estimate is null if all are excluded.
    """
    customer_totals = summarize(
        extend(
            _with_residuals(stage_to_parquet(episodes)),
            scope="explode(array(payment_method_id, NULL))",
        ),
        ["outcome", "scope", "customer_id"],
        n_treated="count_if(treated AND fate = 'matched')",
        n_controls="count_if(NOT treated)",
        **{
            f"n_{reason}": f"count_if(fate = '{reason}')"
            for reason in _EXCLUSION_REASONS
        },
        mass="sum(IF(treated, weight, 0)) FILTER (WHERE fate = 'matched')",
        rise="sum(weight * variable_rate_move) FILTER (WHERE fate = 'matched')",
        gain="sum(IF(treated, weight * residual, 0)) FILTER (WHERE fate = 'matched')",
        influence="sum(pull * residual) FILTER (WHERE fate = 'matched')",
    )
    effect = "(sum(gain) / sum(mass))"
    # Expanded form of sum((influence - effect * mass)^2) over customers.
    sum_of_squares = f"""
        sum(pow(influence, 2)) - 2 * {effect} * sum(influence * mass)
        + pow({effect}, 2) * sum(pow(mass, 2))
    """
    estimates = summarize(
        customer_totals,
        ["outcome", "scope AS payment_method_id"],
        n_treated="sum(n_treated)",
        n_controls="sum(n_controls)",
        n_customers="count(mass)",
        **{f"n_{reason}": f"sum(n_{reason})" for reason in _EXCLUSION_REASONS},
        avg_variable_rise="sum(rise) / sum(mass)",
        effect=effect,
        std_error=f"sqrt(greatest({sum_of_squares}, 0) * count(mass) / (count(mass) - 1)) / sum(mass)",
    )
    margin_of_error = f"{NormalDist().inv_cdf((1 + confidence) / 2)!r}D * std_error"
    return extend(
        estimates,
        ci_low=f"effect - {margin_of_error}",
        ci_high=f"effect + {margin_of_error}",
    )


def _with_residuals(episodes: DataFrame) -> DataFrame:
    """Return treated episodes and their controls, with ``fate`` set to 'matched' for those used.

    ``residual`` is a matched episode's deviation from the control mean, and ``pull`` is the weight
    of that residual in the estimate. For controls, ``pull`` includes a leverage correction for
    their own contribution to the mean. Strata with no sales in the after month are considered past
    the end of the data.
    """
    strata = summarize(
        episodes.filter("NOT departed AND change IS NOT NULL"),
        _STRATUM,
        n_controls="count_if(NOT treated)",
        treated_mass="sum(weight) FILTER (WHERE treated)",
        control_mass="sum(weight) FILTER (WHERE NOT treated)",
        control_change="sum(weight * change) FILTER (WHERE NOT treated)",
        observed="bool_or(still_selling)",
    ).filter(f"observed AND treated_mass > 0 AND n_controls >= {_MIN_CONTROLS}")
    leverage = "(weight / control_mass)"
    classified = extend(
        episodes.join(
            broadcast_if_small(stage_to_parquet(strata)), list(_STRATUM), "left"
        ),
        fate="""
            CASE WHEN departed THEN 'departed'
                 WHEN change IS NULL THEN 'unmeasured'
                 WHEN n_controls IS NULL THEN 'unmatched'
                 ELSE 'matched' END
        """,
    )
    return extend(
        classified.filter("treated OR fate = 'matched'"),
        residual="change - control_change / control_mass",
        pull=f"IF(treated, weight, -treated_mass * {leverage} / sqrt(1 - {leverage}))",
    )
