"""Jobs that price payments."""

from pyspark.sql import DataFrame, SparkSession

from feeline.operators import rating, terms
from feeline.operators.columns import (
    FEE_BOUND_COLUMNS,
    FEE_COLUMNS,
    PAYMENT_COLUMNS,
    RATE_COLUMNS,
)
from feeline.operators.price_book import RuleSource
from feeline.operators.skew import sort_with_salt
from feeline.plans.inputs import read_book, read_rated_payments
from feeline.sources.inputs import read_inputs
from feeline.sources.schemas import (
    CUSTOM_PRICING,
    CUSTOMER_CONTRACTS,
    DEFAULT_PRICING,
    FX_RATES,
    PARTNER_PRICING,
    PAYMENTS,
    VOLUME_TIERS,
)
from feeline.sources.tables import publish_table

_PRICING_INPUTS = (CUSTOM_PRICING, PARTNER_PRICING, DEFAULT_PRICING)


def rate_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    unique_ids: bool = False,
) -> DataFrame:
    """Rate each payment with its active rule, preferring custom to default, and write the fees.

    Rows with the same ``payment_id`` all use their highest-ranked matching rule. If IDs are known
    to be unique, set ``unique_ids`` to skip that step and its shuffle. The result is sorted by ID.
    """
    book, payments = read_book(spark, input_dir, PAYMENTS)
    rate_fn = rating.rate_rows if unique_ids else rating.rate_by_id
    fees = rate_fn(payments, book).selectExpr(
        "payment_id", "total_volume", *FEE_COLUMNS
    )
    return sort_with_salt(
        publish_table(fees, output_dir, "rate_payments"), "payment_id"
    )


def match_custom_pricing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all active custom rules for each payment, before ranking."""
    payments, custom = read_inputs(spark, input_dir, PAYMENTS, CUSTOM_PRICING)
    return rating.join_matching_rules(
        payments, RuleSource.custom(custom), priority_id=1
    )


def match_default_pricing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all active default rules for each payment, before ranking."""
    payments, default = read_inputs(spark, input_dir, PAYMENTS, DEFAULT_PRICING)
    return rating.join_matching_rules(
        payments, RuleSource.default(default), priority_id=2
    )


def select_active_pricing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the highest-ranked rule per payment ID, with its source, date range and rates."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    return rating.select_best_matches(payments, book)


def explain_payment_fees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's fees and applied rule to distinguish zero-fee from unpriced payments."""
    [rated] = read_rated_payments(spark, input_dir)
    return rated.selectExpr(
        *PAYMENT_COLUMNS, "priority_name", "pricing_id", *RATE_COLUMNS, *FEE_COLUMNS
    )


def rate_timestamped_payments(
    spark: SparkSession, input_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Rate payments using the date of the payment timestamp in the billing time zone."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    rated = rating.rate_in_timezone(payments, book, zone)
    return rated.selectExpr("payment_id", "billing_date", "total_volume", *FEE_COLUMNS)


def rate_tiered(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rate payments using the variable rate of the customer's month-to-date volume tier."""
    book, payments, tiers = read_book(spark, input_dir, PAYMENTS, VOLUME_TIERS)
    priced = book.expecting(payments).attach(terms.with_prior_volume(payments))
    return rating.with_fees(terms.with_tier_rate(priced, tiers)).selectExpr(
        "payment_id", "total_volume", "prior_volume", "tier", "total_fee"
    )


def rate_with_min_and_cap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rate payments and clamp each fee to the applied rule's minimum and maximum."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    charged = terms.with_charged_fee(
        rating.rate_rows(payments, book, terms=FEE_BOUND_COLUMNS)
    )
    return charged.selectExpr(
        "payment_id", "total_volume", "total_fee", "charged_fee", "applied"
    )


def convert_fees_fx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each fee to its invoice currency at the latest FX rate as of the payment date."""
    book, payments, quotes = read_book(spark, input_dir, PAYMENTS, FX_RATES)
    rated = rating.rate_rows(payments, book)
    return terms.with_converted_fee(rated, quotes, traffic=payments).selectExpr(
        "payment_id",
        "payment_date",
        "currency",
        "total_fee",
        "fx_rate",
        "converted_fee",
    )


def rate_with_partner_overrides(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rate payments with custom pricing, falling back to partner and then default pricing."""
    payments, contracts, *rules = read_inputs(
        spark, input_dir, PAYMENTS, CUSTOMER_CONTRACTS, *_PRICING_INPUTS
    )
    book = terms.build_partner_price_book(*rules).expecting(payments)
    rated = rating.rate_rows(terms.with_partner(payments, contracts), book)
    return rated.selectExpr(
        "payment_id", "total_volume", "priority_name", "pricing_id", *FEE_COLUMNS
    )


def rate_with_all_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rate payments with partner terms, volume tiers, minimums, caps and currency conversion."""
    payments, contracts, tiers, quotes, *rules = read_inputs(
        spark,
        input_dir,
        PAYMENTS,
        CUSTOMER_CONTRACTS,
        VOLUME_TIERS,
        FX_RATES,
        *_PRICING_INPUTS
    )
    enriched = terms.with_partner(
        terms.with_prior_volume(payments), contracts, payments
    )
    book = terms.build_partner_price_book(*rules).expecting(payments)
    priced = book.attach(enriched, terms=(*RATE_COLUMNS, *FEE_BOUND_COLUMNS))
    charged = terms.with_charged_fee(
        rating.with_fees(terms.with_tier_rate(priced, tiers))
    )
    return terms.with_converted_fee(
        charged, quotes, "charged_fee", payments
    ).selectExpr(
        "payment_id",
        "total_volume",
        "currency",
        "priority_name",
        "tier",
        "total_fee",
        "charged_fee",
        "fx_rate",
        "converted_fee",
    )
