"""Price tables derived from rules: snapshots, normalized timelines, calendars, monthly slices."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from feeline.frames import (
    all_not_null,
    extend,
    over,
    project,
    struct_of,
    summarize,
    union_all,
)
from feeline.functions.dates import END_OF_TIME, RULE_END, date_literal, month_start
from feeline.functions.money import zero_if_null
from feeline.operators.columns import (
    METHOD_KEYS,
    CUSTOMER_METHOD_KEYS,
    RANGE_COLUMNS,
    RATE_COLUMNS,
)
from feeline.operators.intervals import DEFAULT_BINNING, join_point_in_range
from feeline.operators.price_book import PriceBook, RuleSource
from feeline.operators.segments import (
    get_rule_ranges,
    build_effective_segments,
    fill_gaps,
)
from feeline.operators.sizes import broadcast_if_small

_START_OF_TIME = "DATE'0001-01-01'"


def price_snapshot(
    payments: DataFrame, custom: DataFrame, default: DataFrame, as_of: date
) -> DataFrame:
    """Return the rule effective on ``as_of`` per customer and method with a payment or a rule."""
    all_keys = payments.selectExpr(*CUSTOMER_METHOD_KEYS).union(
        custom.selectExpr(*CUSTOMER_METHOD_KEYS)
    )
    customer_methods = all_keys.filter(all_not_null(*CUSTOMER_METHOD_KEYS)).distinct()
    return project(
        PriceBook.standard(custom, default).attach_on(
            customer_methods, as_of, ("ends_at", *RATE_COLUMNS)
        ),
        *CUSTOMER_METHOD_KEYS,
        "nullif(priority_name, 'none') AS priority_name",
        "pricing_id",
        *RANGE_COLUMNS,
        *RATE_COLUMNS,
    )


def normalize_rules(source: RuleSource) -> DataFrame:
    """Return non-overlapping rules that price every payment the same way as ``source``."""
    return source.segments().selectExpr(
        *source.keys,
        "valid_from AS starts_at",
        f"nullif(valid_to, {END_OF_TIME}) AS ends_at",
        "pricing_id",
        *RATE_COLUMNS,
    )


def price_calendar(custom: DataFrame, default: DataFrame) -> DataFrame:
    """Return the effective prices per customer and method as constant-price date intervals.

    The intervals are contiguous and start at the pair's first custom rule. Days without a custom
    rule fall back to the default rule, or to rates of 0 if there is no default either.
    """
    valid_rules = custom.filter(all_not_null(*CUSTOMER_METHOD_KEYS, "starts_at"))
    start_dates = summarize(
        valid_rules, CUSTOMER_METHOD_KEYS, valid_from="min(starts_at)"
    )
    intervals = _price_intervals(
        start_dates,
        build_effective_segments(custom, CUSTOMER_METHOD_KEYS, RATE_COLUMNS),
        default,
    )
    ends_at = f"lead(day) {over(CUSTOMER_METHOD_KEYS, 'day')} AS ends_at"
    return intervals.selectExpr(
        *CUSTOMER_METHOD_KEYS, "day AS starts_at", ends_at, "price.*"
    )


def effective_price_changes(
    customer_methods: DataFrame,
    custom: DataFrame,
    default: DataFrame,
    after: date,
    through: date,
) -> DataFrame:
    """Return the day-over-day rate changes per customer and method in ``(after, through]``."""
    start = date_literal(after)
    end = date_literal(through)
    in_period = f"starts_at <= {end} AND {RULE_END} > {start}"
    custom_segments = build_effective_segments(
        custom.filter(in_period), CUSTOMER_METHOD_KEYS, RATE_COLUMNS
    ).filter(f"valid_to > {start}")
    clipped = extend(custom_segments, valid_from=f"greatest(valid_from, {start})")
    intervals = _price_intervals(
        extend(customer_methods, valid_from=start), clipped, default.filter(in_period)
    )
    rates_changed = " OR ".join(
        f"price.{rate} <> before.{rate}" for rate in RATE_COLUMNS
    )
    old_and_new_columns = {
        f"{side}_{name}": f"{price}.{name}"
        for side, price in (("old", "before"), ("new", "price"))
        for name in ("priority_name", *RATE_COLUMNS)
    }
    return project(
        intervals.filter(f"day <= {end} AND ({rates_changed})"),
        *CUSTOMER_METHOD_KEYS,
        moves_on="day",
        **old_and_new_columns,
    )


def _price_intervals(
    start_dates: DataFrame, custom_segments: DataFrame, default: DataFrame
) -> DataFrame:
    """Return each ``price`` from ``start_dates`` on, its first ``day`` and prior price (``before``)."""
    custom_timeline = fill_gaps(custom_segments, CUSTOMER_METHOD_KEYS, start_dates)
    methods = project(default, *METHOD_KEYS, valid_from=_START_OF_TIME).distinct()
    default_timeline = fill_gaps(
        build_effective_segments(default, METHOD_KEYS, RATE_COLUMNS),
        METHOD_KEYS,
        methods,
    )
    fallback = default_timeline.toDF(
        *(f"default_{name}" for name in default_timeline.columns)
    )
    join_condition = """
        starts_at IS NULL AND payment_method_id = default_payment_method_id
        AND valid_from < default_valid_to AND default_valid_from < valid_to
    """
    priority_expr = """
        CASE WHEN starts_at IS NOT NULL THEN 'custom_pricing'
             WHEN default_starts_at IS NOT NULL THEN 'default_pricing'
             ELSE 'none' END AS priority_name
    """
    rate_exprs = (
        f"{zero_if_null(f'coalesce({rate}, default_{rate})')} AS {rate}"
        for rate in RATE_COLUMNS
    )
    segments = project(
        custom_timeline.join(
            broadcast_if_small(fallback), expr(join_condition), "left"
        ),
        *CUSTOMER_METHOD_KEYS,
        day="greatest(valid_from, default_valid_from)",
        price=struct_of(priority_expr, *rate_exprs),
    )
    return extend(
        segments, before=f"lag(price) {over(CUSTOMER_METHOD_KEYS, 'day')}"
    ).filter("NOT price <=> before")


def split_rules_by_month(payments: DataFrame, book: PriceBook) -> DataFrame:
    """Split each rule's date range by calendar month, keeping only months with any payments."""
    months = project(payments, month=month_start("payment_date")).distinct()
    rules = union_all(
        get_rule_ranges(
            source.rules,
            source.keys,
            f"'{source.name}' AS src",
            "pricing_id",
            *RATE_COLUMNS,
        )
        for source in book.sources
    )
    month_aligned_rules = extend(
        rules, starts_at="valid_from", valid_from=month_start("valid_from")
    )
    # Safe to broadcast: even 10,000 years contain only 120,000 months.
    rule_months = join_point_in_range(
        broadcast(months), "month", month_aligned_rules, [], DEFAULT_BINNING, "rule_"
    )
    return project(
        rule_months,
        src="rule_src",
        pricing_id="rule_pricing_id",
        month="month",
        **{key: f"rule_{key}" for key in CUSTOMER_METHOD_KEYS},
        valid_from="greatest(rule_starts_at, month)",
        valid_to="least(rule_valid_to, add_months(month, 1))",
        **{rate: f"rule_{rate}" for rate in RATE_COLUMNS},
    )
