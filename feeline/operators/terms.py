"""Commercial terms beyond the base rates: partners, volume tiers, fee bounds, currencies and costs.

The optional ``traffic`` argument is a table of raw payments used for hot key detection. It avoids
recomputing an input that is expensive to derive from those payments.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feeline.frames import (
    all_not_null,
    columns_except,
    extend,
    over,
    project,
    summarize,
)
from feeline.functions.dates import AFTER_END_OF_TIME, month_start
from feeline.functions.money import (
    VOLUME_TOTAL,
    clamp_fee,
    convert_to_millionths,
    fee,
    millionths_to_cents,
)
from feeline.operators.columns import (
    FEE_BOUND_COLUMNS,
    METHOD_KEYS,
    CUSTOMER_METHOD_KEYS,
)
from feeline.operators.intervals import DEFAULT_BINNING, join_point_in_range
from feeline.operators.price_book import PriceBook, RuleSource
from feeline.operators.segments import build_effective_segments
from feeline.operators.sizes import broadcast_if_small
from feeline.operators.skew import join_lookup, with_exclusive_running_total

_MAX_TIMESTAMP_SENTINEL = 2**63 - 1


def build_partner_price_book(
    custom: DataFrame, partner: DataFrame, default: DataFrame
) -> PriceBook:
    """Build a price book preferring custom, then partner, then default. See ``with_partner``."""
    unbounded_partner = extend(
        partner, **dict.fromkeys(FEE_BOUND_COLUMNS, "CAST(NULL AS DECIMAL(18,4))")
    )
    return PriceBook(
        RuleSource.custom(custom),
        RuleSource.partner(unbounded_partner),
        RuleSource.default(default),
    )


def with_partner(
    payments: DataFrame, contracts: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Add the customer's ``partner_id``, null for direct and unknown customers."""
    partners = contracts.filter("partner_id IS NOT NULL").selectExpr(
        "customer_id", "partner_id"
    )
    return join_lookup(
        payments, partners, "customer_id", spread_by="payment_id", traffic=traffic
    )


def with_prior_volume(payments: DataFrame) -> DataFrame:
    """Add ``prior_volume``: month-to-date volume per customer and method, before each payment.

    Payments are ordered by date, then ``paid_at`` with nulls last. Tied payments are excluded from
    each other's totals. The result is null if the customer, method or date is null.
    """
    totals = with_exclusive_running_total(
        payments,
        keys=[*CUSTOMER_METHOD_KEYS, month_start("payment_date")],
        day="payment_date",
        tiebreak=f"coalesce(unix_micros(paid_at), {_MAX_TIMESTAMP_SENTINEL}L)",
        amount="total_volume",
    )
    has_keys = all_not_null(*CUSTOMER_METHOD_KEYS, "payment_date")
    prior_volume = f"IF({has_keys}, CAST(total_before AS {VOLUME_TOTAL}), NULL)"
    return extend(totals, prior_volume=prior_volume).drop("total_before")


def with_tier_rate(priced: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add the ``tier`` matching ``prior_volume`` and override ``variable_rate`` with its rate.

    If the tier's rate is null, the rule's rate is kept.
    """
    join_condition = """
        payment_method_id = _method
        AND prior_volume >= _from AND coalesce(prior_volume < _to, true)
    """
    return project(
        priced.join(
            broadcast_if_small(_build_tier_bands(tiers)), expr(join_condition), "left"
        ),
        *columns_except(priced, ["tier", "variable_rate"]),
        tier="_band.tier",
        variable_rate="coalesce(_band.variable_rate, variable_rate)",
    )


def _build_tier_bands(tiers: DataFrame) -> DataFrame:
    """Split tiers into non-overlapping volume bands. The highest ``tier_id`` takes precedence."""
    boundaries = project(
        tiers, _method="payment_method_id", _from="explode(array(lo, hi))"
    )
    bands = extend(
        boundaries.filter("_from IS NOT NULL").distinct(),
        _to=f"lead(_from) {over(['_method'], '_from')}",
    )
    join_condition = (
        "payment_method_id = _method AND lo <= _from AND coalesce(_from < hi, true)"
    )
    return summarize(
        bands.join(tiers, expr(join_condition)),
        ["_method", "_from", "_to"],
        _band="max_by(struct(tier, variable_rate), tier_id)",
    )


def with_charged_fee(rated: DataFrame) -> DataFrame:
    """Add ``charged_fee``, the fee clamped to the rule's bounds, and ``applied``, the bound used.

    The cap takes precedence if it is below the minimum.
    """
    clamped_fee = clamp_fee("total_fee")
    return extend(
        rated,
        charged_fee=clamped_fee,
        applied=f"""
            CASE WHEN {clamped_fee} > total_fee THEN 'min'
                 WHEN {clamped_fee} < total_fee THEN 'cap'
                 ELSE 'none' END
        """,
    )


def with_fx_rate(
    payments: DataFrame, quotes: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Add the latest ``quoted_on`` and ``fx_rate`` as of the payment date, with no age limit."""
    valid_quotes = quotes.filter(
        "currency IS NOT NULL AND quoted_on IS NOT NULL AND fx_rate IS NOT NULL"
    )
    daily_rates = summarize(
        valid_quotes, ["currency", "quoted_on"], fx_rate="max_by(fx_rate, quote_id)"
    )
    ranges = project(
        daily_rates,
        "currency",
        "fx_rate",
        valid_from="quoted_on",
        valid_to=f"lead(quoted_on, 1, {AFTER_END_OF_TIME}) {over(['currency'], 'quoted_on')}",
    )
    joined = join_point_in_range(
        payments,
        "payment_date",
        ranges,
        ["currency"],
        DEFAULT_BINNING,
        "_quote_",
        "left",
        traffic,
    )
    quote_columns = {"quoted_on": "_quote_valid_from", "fx_rate": "_quote_fx_rate"}
    return project(joined, *columns_except(payments, quote_columns), **quote_columns)


def with_converted_fee(
    rated: DataFrame,
    quotes: DataFrame,
    amount: str = "total_fee",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Add ``fx_rate`` and ``converted_fee``: ``amount`` in the invoice currency, to the cent."""
    converted = millionths_to_cents(
        convert_to_millionths(amount, "fx_rate"), "DECIMAL(30,2)"
    )
    return extend(with_fx_rate(rated, quotes, traffic), converted_fee=converted)


def with_cost(
    payments: DataFrame, costs: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Add the processing ``cost``, null if no cost version applies or the volume is null."""
    segments = build_effective_segments(
        costs, METHOD_KEYS, ["fixed_cost", "variable_cost"], rule_id="cost_id"
    )
    joined = join_point_in_range(
        payments,
        "payment_date",
        segments,
        METHOD_KEYS,
        DEFAULT_BINNING,
        "_cost_",
        "left",
        traffic,
    )
    cost_expr = fee("_cost_fixed_cost", "_cost_variable_cost")
    return project(
        joined,
        *columns_except(payments, ["cost"]),
        cost=f"IF(_cost_valid_from IS NULL, NULL, {cost_expr})",
    )
