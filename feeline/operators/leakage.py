"""Revenue leakage checks: unpriced payments and stale exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feeline.frames import extend, project, summarize
from feeline.functions.money import VOLUME_TOTAL, sum_or_zero
from feeline.functions.text import normalize_text
from feeline.operators.columns import METHOD_KEYS, PAYMENT_COLUMNS
from feeline.operators.payment_checks import find_match_anomalies, filter_unpriced
from feeline.operators.price_book import PriceBook
from feeline.operators.rating import rate_rows
from feeline.operators.segments import get_rule_ranges
from feeline.operators.sizes import broadcast_if_small
from feeline.operators.terms import with_fx_rate

# The method id, normalized to ignore case, accents and surrounding whitespace.
_NORMALIZED_METHOD = normalize_text("payment_method_id")


def count_unpriced_by_cause(
    payments: DataFrame, custom: DataFrame, default: DataFrame
) -> DataFrame:
    """Count the rows from ``payment_checks.filter_unpriced`` by method and ``cause``.

    A method is considered misspelt if it differs only in case, accents or surrounding whitespace
    from the most common spelling in the default rules. ``recoverable_fee`` is the fee the rows
    would be charged with that ``suggested_method`` and their own payment id.
    """
    book = PriceBook.standard(custom, default).expecting(payments)
    with_coverage = filter_unpriced(find_match_anomalies(payments, book)).join(
        broadcast_if_small(_summarize_default_coverage(default)),
        expr(f"{_NORMALIZED_METHOD} = loose"),
        "left",
    )
    classified = project(
        with_coverage,
        "customer_id",
        "payment_date",
        "total_volume",
        written="payment_method_id",
        payment_method_id="coalesce(schedule.payment_method_id, payment_method_id)",
        suggested_method="nullif(schedule.payment_method_id, payment_method_id)",
        cause="""
            CASE WHEN payment_id IS NULL THEN 'no_payment_id'
                 WHEN payment_method_id IS NULL THEN 'no_method'
                 WHEN payment_date IS NULL THEN 'no_date'
                 WHEN schedule IS NULL THEN 'no_schedule'
                 WHEN payment_method_id <> schedule.payment_method_id THEN 'misspelt_method'
                 WHEN payment_date < schedule.opens THEN 'before_schedule'
                 WHEN payment_date >= schedule.closes THEN 'after_schedule'
                 ELSE 'schedule_gap' END
        """,
    )
    return summarize(
        rate_rows(classified, book),
        ["written AS payment_method_id", "cause", "suggested_method"],
        n_payments="count(*)",
        total_volume=sum_or_zero("total_volume", VOLUME_TOTAL),
        recoverable_fee=sum_or_zero("total_fee"),
    )


def _summarize_default_coverage(default: DataFrame) -> DataFrame:
    """Return each normalized method's most common spelling and that spelling's rule date range."""
    spellings = summarize(
        get_rule_ranges(default, METHOD_KEYS),
        METHOD_KEYS,
        n_rules="count(*)",
        opens="min(valid_from)",
        closes="max(valid_to)",
    )
    return summarize(
        spellings,
        [f"{_NORMALIZED_METHOD} AS loose"],
        schedule="max(struct(n_rules, payment_method_id, opens, closes))",
    )


def find_stale_quotes(
    payments: DataFrame, quotes: DataFrame, max_age_days: int
) -> DataFrame:
    """Return payments whose FX quote is missing or older than ``max_age_days``, with the reason."""
    classified = project(
        extend(
            with_fx_rate(payments, quotes), age_days="datediff(payment_date, quoted_on)"
        ),
        *PAYMENT_COLUMNS,
        "currency",
        "quoted_on",
        "age_days",
        reason=f"""
            CASE WHEN currency IS NULL THEN 'no_currency'
                 WHEN payment_date IS NULL THEN 'no_date'
                 WHEN quoted_on IS NULL THEN 'no_quote'
                 WHEN age_days > {max_age_days} THEN 'stale_quote' END
        """,
    )
    return classified.filter("reason IS NOT NULL")
