"""Jobs that detect and analyze price changes."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from feeline.operators import change_effects, governance
from feeline.operators.changes import (
    audit_trail,
    change_events,
    dated_changes,
    version_history,
)
from feeline.operators.columns import CUSTOMER_METHOD_KEYS
from feeline.operators.governance import AlertThresholds
from feeline.operators.skew import sort_with_salt
from feeline.plans.inputs import read_changes
from feeline.sources.inputs import read_input, read_inputs
from feeline.sources.schemas import (
    CHECKOUTS,
    CUSTOM_PRICING,
    CUSTOMER_CONTRACTS,
    PAYMENTS,
)
from feeline.sources.tables import publish_table


def detect_pricing_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Write one event, with old and new rates, for each rate change per customer and method.

    Versions whose predecessor has a null fixed rate are skipped unless ``exact`` is set.
    """
    events = change_events(read_input(spark, input_dir, CUSTOM_PRICING), exact=exact)
    published = publish_table(
        events.drop("pricing_id"), output_dir, "detect_pricing_changes"
    )
    return sort_with_salt(published, *CUSTOMER_METHOD_KEYS, "pricing_updated_at")


def pricing_changes_as_of(
    spark: SparkSession, input_dir: str, as_of: date = date(2023, 12, 31)
) -> DataFrame:
    """Return the change events that took effect on or before ``as_of``."""
    events = change_events(read_input(spark, input_dir, CUSTOM_PRICING), as_of)
    return sort_with_salt(
        events.drop("pricing_id"), *CUSTOMER_METHOD_KEYS, "pricing_updated_at"
    )


def pricing_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every custom rule version with the previous version's rates."""
    return version_history(read_input(spark, input_dir, CUSTOM_PRICING))


def pricing_audit_trail(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit trail of who changed what, when and why, for every custom rule version."""
    audit_records = audit_trail(read_input(spark, input_dir, CUSTOM_PRICING))
    return publish_table(audit_records, output_dir, "pricing_audit_trail")


def audit_dashboard_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count price increases and decreases by month, payment method and reason."""
    changes = dated_changes(read_input(spark, input_dir, CUSTOM_PRICING), "reason")
    return governance.count_changes_by_direction(changes)


def top_customers_by_changes(
    spark: SparkSession, input_dir: str, top: int = 10
) -> DataFrame:
    """Rank the customers with the most price changes in each year."""
    [changes] = read_changes(spark, input_dir)
    return governance.most_changed_customers(changes, top)


def changes_near_renewal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the count and size of price changes by distance to a contract anniversary."""
    changes, contracts = read_changes(spark, input_dir, CUSTOMER_CONTRACTS)
    return governance.summarize_by_renewal_distance(changes, contracts)


def unstable_pricing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the frequency and volatility of each customer's price changes."""
    [changes] = read_changes(spark, input_dir)
    return governance.price_volatility(changes)


def change_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_fixed_delta: Decimal = AlertThresholds.max_fixed_delta,
    max_variable_delta: Decimal = AlertThresholds.max_variable_delta,
    max_sigmas: Decimal = AlertThresholds.max_sigmas,
    max_changes: int = AlertThresholds.max_changes,
    within_days: int = AlertThresholds.within_days,
) -> DataFrame:
    """Write alerts for changes that are too large, too frequent or outliers for their method."""
    [changes] = read_changes(spark, input_dir)
    thresholds = AlertThresholds(
        max_fixed_delta, max_variable_delta, max_sigmas, max_changes, within_days
    )
    return publish_table(
        governance.detect_alerts(changes, thresholds), output_dir, "change_alerts"
    )


def robust_change_outliers(
    spark: SparkSession, input_dir: str, sigmas: Decimal = Decimal(4)
) -> DataFrame:
    """Find variable-rate change outliers by sigma clipping, so spikes cannot mask smaller ones."""
    [changes] = read_changes(spark, input_dir)
    return governance.find_sigma_clip_outliers(changes, sigmas)


def change_impact(spark: SparkSession, input_dir: str, days: int = 90) -> DataFrame:
    """Measure payment count and volume before each price change and from its effective date."""
    changes, payments = read_changes(spark, input_dir, PAYMENTS)
    return change_effects.volume_impact(changes, payments, days)


def volume_rate_correlation(
    spark: SparkSession, input_dir: str, days: int = 90
) -> DataFrame:
    """Correlate the size of variable-rate changes with the change in volume, per method."""
    return change_effects.volume_correlation(change_impact(spark, input_dir, days))


def change_checkout_effect(
    spark: SparkSession, input_dir: str, days: int = 30
) -> DataFrame:
    """Compare checkout conversion and fraud before each change and from its effective date."""
    changes, checkouts = read_changes(spark, input_dir, CHECKOUTS)
    return change_effects.checkout_impact(changes, checkouts, days)


def change_fee_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each price change's incremental fees on the payments priced by the new version."""
    custom, payments = read_inputs(spark, input_dir, CUSTOM_PRICING, PAYMENTS)
    return change_effects.fee_impact(dated_changes(custom), payments, custom)


def change_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-payment features: days since the last price change and the 90-day change count."""
    changes, payments = read_changes(spark, input_dir, PAYMENTS)
    return publish_table(
        change_effects.with_change_history(payments, changes),
        output_dir,
        "change_features",
    )
