"""Jobs that build price tables from the pricing rules."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from feeline.frames import extend, union_all
from feeline.operators import calendars, rule_keys, screening
from feeline.operators.columns import (
    METHOD_KEYS,
    CUSTOMER_METHOD_KEYS,
    RANGE_COLUMNS,
    RATE_COLUMNS,
)
from feeline.operators.price_book import PriceBook, RuleSource
from feeline.operators.rule_checks import RateBounds
from feeline.plans.inputs import read_book
from feeline.sources.inputs import read_input, read_inputs, read_input_strict
from feeline.sources.layouts import BY_MONTH
from feeline.sources.schemas import CUSTOM_PRICING, DEFAULT_PRICING, PAYMENTS
from feeline.sources.tables import resolve_output_folder, publish_table


def active_pricing_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2024, 6, 30),
) -> DataFrame:
    """Write a snapshot of the price in effect on ``as_of`` for every customer and method."""
    inputs = read_inputs(spark, input_dir, PAYMENTS, CUSTOM_PRICING, DEFAULT_PRICING)
    return publish_table(
        calendars.price_snapshot(*inputs, as_of), output_dir, "active_pricing_snapshot"
    )


def normalize_timeline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the custom rules as non-overlapping segments that preserve every payment's price."""
    source = RuleSource.custom(read_input(spark, input_dir, CUSTOM_PRICING))
    return publish_table(
        calendars.normalize_rules(source), output_dir, "normalize_timeline"
    )


def effective_price_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's effective price history, including expiries and fallbacks."""
    custom_rules, default_rules = read_inputs(
        spark, input_dir, CUSTOM_PRICING, DEFAULT_PRICING
    )
    return calendars.price_calendar(custom_rules, default_rules)


def monthly_rule_buckets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rules partitioned by month, so each month of payments needs only one partition."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    monthly_rules = calendars.split_rules_by_month(payments, book)
    return publish_table(monthly_rules, output_dir, "monthly_rule_buckets", BY_MONTH)


def assign_rule_keys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both rule tables with surrogate keys for deterministic tie-breaking.

    Only the required columns are used. For equal start dates, keys increase with end date and then
    rates; duplicate rows get distinct keys. The output tables store the key as ``pricing_id``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    versioned_dfs = []
    sources = {
        "custom": (CUSTOM_PRICING, CUSTOMER_METHOD_KEYS),
        "default": (DEFAULT_PRICING, METHOD_KEYS),
    }
    for name, (table, keys) in sources.items():
        rules = read_input_strict(spark, input_dir, table).select(*table.required)
        keyed_rules = publish_table(
            rule_keys.with_rule_keys(rules, keys), output_folder, f"keyed_{table.name}"
        )
        versioned_dfs.append(
            extend(rule_keys.with_version_numbers(keyed_rules, keys), src=f"'{name}'")
        )
    return union_all(versioned_dfs).selectExpr(
        "src",
        *CUSTOMER_METHOD_KEYS,
        "version_no",
        "pricing_id AS rule_key",
        *RANGE_COLUMNS,
        *RATE_COLUMNS,
    )


def publish_validated_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lowest_fixed: Decimal | None = Decimal(0),
    highest_fixed: Decimal | None = Decimal("0.60"),
    lowest_variable: Decimal | None = Decimal(0),
    highest_variable: Decimal | None = Decimal("0.10"),
) -> DataFrame:
    """Publish valid rules, quarantine invalid ones, and report the fee impact of removing them.

    A payment whose rule is quarantined falls back to the next published rule in effect, or to a
    zero fee if there is none.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    book, payments = read_book(spark, input_dir, PAYMENTS)
    bounds = RateBounds(lowest_fixed, highest_fixed), RateBounds(
        lowest_variable, highest_variable
    )
    published_sources, invalid_dfs = [], []
    for source in book.sources:
        valid_rules, invalid_rules = screening.split_valid_and_invalid_rules(
            source, *bounds
        )
        published_sources.append(
            replace(
                source,
                rules=publish_table(
                    valid_rules, output_folder, f"published_{source.label}"
                ),
            )
        )
        invalid_dfs.append(extend(invalid_rules, src=f"'{source.name}'"))
    quarantined_rules = publish_table(
        union_all(invalid_dfs), output_folder, "quarantined_rules"
    )
    return screening.compute_quarantine_impact(
        payments, book, PriceBook(*published_sources), quarantined_rules
    )
