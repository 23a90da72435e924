"""Rating: match each payment to its pricing rule and compute its fees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feeline.frames import extend, greatest_per_key, project, struct_of, summarize
from feeline.functions.dates import local_date
from feeline.functions.money import fee, zero_if_null
from feeline.operators.columns import (
    FEE_COLUMNS,
    CUSTOMER_METHOD_KEYS,
    PAYMENT_COLUMNS,
    RANGE_COLUMNS,
    RATE_COLUMNS,
)
from feeline.operators.price_book import PRECEDENCE, PriceBook, RuleSource
from feeline.operators.segments import get_rule_ranges
from feeline.operators.skew import with_group_totals

# Across sources, the rule that sorts highest by these expressions takes precedence.
_RANK_ORDER = ("-priority_id", *PRECEDENCE)
# Aggregate expression for a group's top-ranked attached rule, as a struct that includes its rates.
BEST_RULE = (
    f"max(IF(priority_id IS NULL, NULL, {struct_of(*_RANK_ORDER, *RATE_COLUMNS)}))"
)
RATED_PAYMENT_COLUMNS = ("payment_id", "total_volume", *FEE_COLUMNS)
_MATCHED_PAYMENT_COLUMNS = (
    "payment_id",
    "customer_id",
    "payment_date",
    "payment_method_id",
    "total_volume",
)
# Total fee for an ``aggregate_daily_volumes`` row with a rule attached.
DAILY_FEE = f"({zero_if_null('fixed_rate')} * n_with_volume + {zero_if_null('variable_rate')} * volume)"


def aggregate_daily_volumes(payments: DataFrame) -> DataFrame:
    """Aggregate payments by customer, method and date, which fully determine their rule."""
    return summarize(
        payments,
        [*CUSTOMER_METHOD_KEYS, "payment_date"],
        n_payments="count(*)",
        n_with_volume="count(total_volume)",
        volume="sum(total_volume)",
    )


def with_fees(df: DataFrame) -> DataFrame:
    """Add the unrounded fixed, variable and total fees, computed from each row's rates and volume.

    A null rate is treated as 0. If the volume is null, only the fixed fee is populated.
    """
    return extend(
        df,
        total_fixed_fee=zero_if_null("fixed_rate"),
        total_variable_fee=f"{zero_if_null('variable_rate')} * total_volume",
        total_fee=fee(),
    )


def rate_rows(
    payments: DataFrame,
    book: PriceBook,
    day: str = "payment_date",
    terms: Sequence[str] = (),
) -> DataFrame:
    """Rate each row independently, adding its rule, the rule's extra ``terms`` and the fees.

    This is stateless, so ``payments`` may be a streaming DataFrame.
    """
    return with_fees(book.attach(payments, day, (*RATE_COLUMNS, *terms)))


def rate_by_id(payments: DataFrame, book: PriceBook) -> DataFrame:
    """Rate every row with the top-ranked rule across all rows that share its ``payment_id``.

    Rows with a null id get no rule. If ids are non-null and unique, ``rate_rows`` gives the
    same fees without the shuffle by id.
    """
    with_best_rule = with_group_totals(
        payments.selectExpr(*PAYMENT_COLUMNS),
        "payment_id",
        {"best": BEST_RULE},
        book.attach,
    )
    rated = with_fees(with_best_rule.selectExpr("payment_id", "total_volume", "best.*"))
    return rated.selectExpr(*RATED_PAYMENT_COLUMNS)


def rate_in_timezone(
    payments: DataFrame, book: PriceBook, timezone: str, timestamp_col: str = "paid_at"
) -> DataFrame:
    """Rate each row on its ``billing_date``, the date of ``timestamp_col`` in ``timezone``."""
    return rate_rows(
        extend(payments, billing_date=local_date(timestamp_col, timezone)),
        book,
        "billing_date",
    )


def join_matching_rules(
    payments: DataFrame, source: RuleSource, priority_id: int
) -> DataFrame:
    """Return one row per payment and matching active rule in ``source``, before ranking."""
    ranges = get_rule_ranges(source.rules, source.keys, *RANGE_COLUMNS, *RATE_COLUMNS)
    return project(
        source.join(payments, "payment_date", ranges, "inner"),
        *_MATCHED_PAYMENT_COLUMNS,
        **{name: f"{source.prefix}{name}" for name in (*RANGE_COLUMNS, *RATE_COLUMNS)},
        priority_id=str(priority_id),
        priority_name=f"'{source.label}'",
    )


def select_best_matches(payments: DataFrame, book: PriceBook) -> DataFrame:
    """Return the best match per ``payment_id``, with the columns of ``join_matching_rules``.

    If several rows of an id match that rule, ties are broken by latest date, then largest volume.
    """
    matched = book.attach(payments, terms=("ends_at", *RATE_COLUMNS)).filter(
        "priority_id IS NOT NULL"
    )
    rule_columns = (*RANGE_COLUMNS, *RATE_COLUMNS, "priority_id", "priority_name")
    best_matches = greatest_per_key(
        matched.selectExpr(*PAYMENT_COLUMNS, *rule_columns, "pricing_id"),
        ["payment_id"],
        [*_RANK_ORDER, "payment_date", "total_volume", "customer_id"],
    )
    return best_matches.selectExpr(*_MATCHED_PAYMENT_COLUMNS, *rule_columns)
