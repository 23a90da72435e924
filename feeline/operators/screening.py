"""Rule validation before publishing, and the fee impact of quarantining invalid rules."""

from pyspark.sql import DataFrame

from feeline.frames import all_not_null, extend, project, summarize, union_all
from feeline.functions.dates import RULE_END
from feeline.functions.money import FEE_TOTAL, sum_or_zero
from feeline.operators.price_book import PriceBook, RuleSource
from feeline.operators.rating import DAILY_FEE, aggregate_daily_volumes
from feeline.operators.rule_checks import RateBounds


def split_valid_and_invalid_rules(
    source: RuleSource, fixed_bounds: RateBounds, variable_bounds: RateBounds
) -> tuple[DataFrame, ...]:
    """Return valid rules unchanged, and invalid rules with their first failed check as ``fault``.

    A single null rate, overlapping ranges and duplicates do not fail validation.
    """
    failure_reason = f"""
        CASE WHEN NOT ({all_not_null(*source.keys, "starts_at")}) THEN 'incomplete'
             WHEN {RULE_END} <= starts_at THEN 'bad_range'
             WHEN fixed_rate IS NULL AND variable_rate IS NULL THEN 'no_rates'
             WHEN {fixed_bounds.breached_by("fixed_rate")} THEN 'bad_fixed_rate'
             WHEN {variable_bounds.breached_by("variable_rate")} THEN 'bad_variable_rate' END
    """
    invalid_rules = extend(source.rules, fault=failure_reason).filter(
        "fault IS NOT NULL"
    )
    return source.rules.filter(f"{failure_reason} IS NULL"), invalid_rules


def compute_quarantine_impact(
    payments: DataFrame,
    book: PriceBook,
    published_book: PriceBook,
    quarantined_rules: DataFrame,
) -> DataFrame:
    """Return each rule's ``status``, the payment count it prices in ``book``, and the fee impact.

    ``fee_delta`` is those payments' fees under ``published_book`` minus their fees under ``book``.
    ``quarantined_rules`` has the ``src``, ``pricing_id`` and ``fault`` of the unpublished rules.
    """
    daily_volumes = aggregate_daily_volumes(payments)
    baseline = project(
        book.expecting(payments).attach(daily_volumes),
        *daily_volumes.columns,
        src="replace(priority_name, '_pricing')",
        winner="pricing_id",
        old_fee=DAILY_FEE,
    )
    impact = summarize(
        published_book.expecting(payments).attach(baseline),
        ["src", "winner AS pricing_id"],
        n_won="sum(n_payments)",
        fee_delta=f"{sum_or_zero(DAILY_FEE)} - {sum_or_zero('old_fee')}",
    )
    published_dfs = (
        project(source.rules, "pricing_id", src=f"'{source.name}'")
        for source in published_book.sources
    )
    rules = union_all(
        [quarantined_rules.select("src", "pricing_id", "fault"), *published_dfs]
    )
    return project(
        rules.join(impact, ["src", "pricing_id"], "left"),
        "src",
        "pricing_id",
        status="coalesce(fault, 'published')",
        n_won="coalesce(n_won, 0)",
        fee_delta=f"CAST(coalesce(fee_delta, 0) AS {FEE_TOTAL})",
    )
