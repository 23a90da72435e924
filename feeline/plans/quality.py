"""Jobs that each run one data quality check. An empty result means the check passed."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from feeline.operators import leakage, payment_checks, rule_checks
from feeline.operators.columns import METHOD_KEYS, CUSTOMER_METHOD_KEYS
from feeline.operators.rating import rate_by_id
from feeline.operators.skew import sort_with_salt
from feeline.plans.inputs import read_book
from feeline.sources.inputs import read_input, read_inputs
from feeline.sources.schemas import CUSTOM_PRICING, DEFAULT_PRICING, FX_RATES, PAYMENTS


def qc_custom_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find custom rules with overlapping or adjacent date ranges per customer and method."""
    custom = read_input(spark, input_dir, CUSTOM_PRICING)
    return sort_with_salt(
        rule_checks.find_overlapping_or_adjacent_ranges(custom, CUSTOMER_METHOD_KEYS),
        *CUSTOMER_METHOD_KEYS,
        "a_starts_at"
    )


def qc_default_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find default rules with overlapping or adjacent date ranges per payment method."""
    default = read_input(spark, input_dir, DEFAULT_PRICING)
    return sort_with_salt(
        rule_checks.find_overlapping_or_adjacent_ranges(default, METHOD_KEYS),
        *METHOD_KEYS,
        "a_starts_at"
    )


def qc_strict_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find rule pairs that overlap by at least one day, excluding adjacent ranges."""
    [book] = read_book(spark, input_dir)
    return rule_checks.find_strict_overlaps(book)


def qc_custom_duplicate_starts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate custom rule start dates per customer and payment method."""
    custom = read_input(spark, input_dir, CUSTOM_PRICING)
    return sort_with_salt(
        rule_checks.find_duplicate_starts(custom, CUSTOMER_METHOD_KEYS),
        *CUSTOMER_METHOD_KEYS,
        "starts_at"
    )


def qc_default_duplicate_starts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate default rule start dates per payment method."""
    default = read_input(spark, input_dir, DEFAULT_PRICING)
    return sort_with_salt(
        rule_checks.find_duplicate_starts(default, METHOD_KEYS),
        *METHOD_KEYS,
        "starts_at"
    )


def qc_inverted_ranges(
    spark: SparkSession, input_dir: str, exact: bool = False
) -> DataFrame:
    """Find custom and default rules that end before they start.

    With ``exact``, rules that end on the day they start are reported too.
    """
    [book] = read_book(spark, input_dir)
    return rule_checks.find_inverted_ranges(rule_checks.union_rule_sources(book), exact)


def qc_custom_inverted_ranges(
    spark: SparkSession, input_dir: str, exact: bool = False
) -> DataFrame:
    """Find custom rules that end before they start, reading only the custom pricing table."""
    custom = read_input(spark, input_dir, CUSTOM_PRICING)
    return rule_checks.find_inverted_ranges(
        rule_checks.select_custom_rule_columns(custom), exact
    )


def qc_rate_bounds(
    spark: SparkSession,
    input_dir: str,
    lowest: Decimal | None = Decimal(0),
    highest: Decimal | None = None,
    lowest_fixed: Decimal | None = None,
    highest_fixed: Decimal | None = None,
) -> DataFrame:
    """Find custom and default rules with out-of-bounds rates (negative rates by default).

    ``lowest`` and ``highest`` apply to both rates. ``lowest_fixed`` and ``highest_fixed`` override
    them for the fixed rate, which is an amount rather than a multiplier.
    """
    [book] = read_book(spark, input_dir)
    variable_bounds = rule_checks.RateBounds(lowest, highest)
    fixed_bounds = rule_checks.RateBounds(
        lowest if lowest_fixed is None else lowest_fixed,
        highest if highest_fixed is None else highest_fixed,
    )
    return rule_checks.find_out_of_bounds_rates(
        rule_checks.union_rule_sources(book), fixed_bounds, variable_bounds
    ).drop("src")


def qc_contradictory_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find custom and default rules whose minimum fee exceeds their maximum fee."""
    [book] = read_book(spark, input_dir)
    return rule_checks.find_inverted_fee_bounds(book)


def qc_null_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find custom rules with both rates null, which override the default and yield a zero fee."""
    custom = read_input(spark, input_dir, CUSTOM_PRICING)
    return rule_checks.find_missing_rates(
        rule_checks.select_custom_rule_columns(custom)
    )


def qc_noop_changes(
    spark: SparkSession, input_dir: str, exact: bool = False
) -> DataFrame:
    """Find custom rule versions whose rates are unchanged from the previous version.

    Versions whose previous fixed rate is null are skipped unless ``exact`` is set.
    """
    unchanged = rule_checks.find_unchanged_versions(
        read_input(spark, input_dir, CUSTOM_PRICING), exact
    )
    return sort_with_salt(
        unchanged.drop("pricing_id"), *CUSTOMER_METHOD_KEYS, "starts_at"
    )


def qc_custom_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps of more than one day between consecutive custom rules per customer and method."""
    custom = read_input(spark, input_dir, CUSTOM_PRICING)
    return sort_with_salt(
        rule_checks.find_gaps_after_previous(custom, CUSTOMER_METHOD_KEYS),
        *CUSTOMER_METHOD_KEYS,
        "starts_at"
    )


def qc_default_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps of more than one day between consecutive default rules per payment method."""
    default = read_input(spark, input_dir, DEFAULT_PRICING)
    return sort_with_salt(
        rule_checks.find_gaps_after_previous(default, METHOD_KEYS),
        *METHOD_KEYS,
        "starts_at"
    )


def qc_strict_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find coverage gaps in each rule timeline and count the payments in each gap."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    return payment_checks.find_coverage_gaps(payments, book)


def qc_unpriced_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find payments that match no rule and would not be charged a fee."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    return payment_checks.filter_unpriced(
        payment_checks.find_match_anomalies(payments, book)
    )


def qc_multiple_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find payments matching more than two rules before ranking, by descending match count."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    overmatched = payment_checks.filter_overmatched(
        payment_checks.find_match_anomalies(payments, book)
    )
    return sort_with_salt(overmatched, "total_matches", descending=True)


def qc_ambiguous_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find payments matching multiple rules in one source, with the fee range of top-ranked rules."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    return payment_checks.find_ambiguous_matches(payments, book)


def qc_negative_fees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find rated payments with a negative fixed, variable or total fee."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    return payment_checks.filter_negative_fees(rate_by_id(payments, book))


def qc_repeated_payment_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate payment IDs, distinguishing exact duplicates from conflicting versions."""
    return payment_checks.find_duplicate_ids(read_input(spark, input_dir, PAYMENTS))


def qc_stale_fx_rates(
    spark: SparkSession, input_dir: str, max_age_days: int = 4
) -> DataFrame:
    """Find payments whose FX quote is missing or older than ``max_age_days``.

    The default threshold allows for a long weekend.
    """
    payments, quotes = read_inputs(spark, input_dir, PAYMENTS, FX_RATES)
    return leakage.find_stale_quotes(payments, quotes, max_age_days)


def unpriced_payment_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count unpriced payments by cause, with the fees recoverable by fixing misspelled methods."""
    inputs = read_inputs(spark, input_dir, PAYMENTS, CUSTOM_PRICING, DEFAULT_PRICING)
    return leakage.count_unpriced_by_cause(*inputs)


def rule_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the payments each rule matched and priced; flag invalid, unused and shadowed rules."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    return payment_checks.summarize_rule_usage(payments, book)
