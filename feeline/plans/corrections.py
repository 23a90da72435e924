"""Jobs that merge payment and pricing corrections and compute their fee impact."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feeline.functions.dates import timestamp_literal
from feeline.operators import corrections, maintenance
from feeline.operators.columns import (
    FEE_BOUND_COLUMNS,
    CUSTOMER_METHOD_KEYS,
    RANGE_COLUMNS,
    RATE_COLUMNS,
)
from feeline.operators.price_book import PriceBook
from feeline.plans.inputs import read_book
from feeline.sources.inputs import fingerprint_inputs, read_input, read_inputs
from feeline.sources.layouts import BY_PAYMENT_MONTH, BY_RECEIVED_MONTH, BY_RULE_ID
from feeline.sources.schemas import (
    CUSTOM_PRICING,
    DEFAULT_PRICING,
    PAYMENTS,
    PRICING_EDITS,
)
from feeline.sources.tables import Table, resolve_output_folder, publish_table

_INPUTS_WITH_EDITS = (PAYMENTS, CUSTOM_PRICING, DEFAULT_PRICING, PRICING_EDITS)


def upsert_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert resent and amended payments into a table with one row per payment ID.

    Payments received at or after ``since`` are merged. If the table does not exist, it is first
    initialized with the earlier payments. Rows with a null ID are written to a quarantine table.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    payments = read_input(spark, input_dir, PAYMENTS)
    historical_payments, new_payments = _split_by_received_at(payments, since)
    table = Table(spark, f"{output_folder}/upsert_payments", BY_RECEIVED_MONTH)
    if not table.exists:
        maintenance.merge_payments(table, historical_payments)
    maintenance.merge_payments(table, new_payments)
    publish_table(
        payments.filter("payment_id IS NULL"), output_folder, "payments_without_id"
    )
    return table.read().selectExpr(*PAYMENTS.columns)


def apply_pricing_edits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a change log of inserts, updates and deletes into a stored copy of the custom rules.

    The copy is created if it does not exist.
    """
    custom_rules, edits = read_inputs(spark, input_dir, CUSTOM_PRICING, PRICING_EDITS)
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/apply_pricing_edits",
        BY_RULE_ID,
    )
    if not table.exists:
        table.replace(corrections.as_baseline_edits(custom_rules))
    maintenance.merge_edits(table, edits)
    rules = corrections.drop_deleted_rules(table.read())
    return rules.selectExpr(
        "pricing_id",
        *CUSTOMER_METHOD_KEYS,
        *RANGE_COLUMNS,
        *RATE_COLUMNS,
        *FEE_BOUND_COLUMNS,
        "edited",
    )


def rate_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: datetime = datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Update the rated table, recomputing only the months affected by new payments or rule edits.

    Payments received at or after ``since`` are new. If the table does not exist, it is first built
    from the earlier payments using the unedited rules. Rerunning on the same files is a no-op.
    """
    payments, custom_rules, default_rules, edits = read_inputs(
        spark, input_dir, *_INPUTS_WITH_EDITS
    )
    historical_payments, new_payments = _split_by_received_at(payments, since)
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/rate_incremental",
        BY_PAYMENT_MONTH,
    )
    if not table.exists:
        maintenance.rate_all_months(
            table, historical_payments, PriceBook.standard(custom_rules, default_rules)
        )
    idempotency_key = f"{fingerprint_inputs(spark, input_dir, *_INPUTS_WITH_EDITS)} since {since.isoformat()}"
    maintenance.rerate_affected_months(
        table,
        payments,
        new_payments,
        custom_rules,
        default_rules,
        edits,
        idempotency_key,
    )
    return table.read()


def rerate_payments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-rate all payments using the edited rules and write those whose fee changes."""
    payments, custom_rules, default_rules, edits = read_inputs(
        spark, input_dir, *_INPUTS_WITH_EDITS
    )
    original_rules = corrections.affected_timelines(custom_rules, edits)
    edited_rules = corrections.apply_edits(original_rules, edits)
    changed_payments = corrections.fee_corrections(
        payments, original_rules, edited_rules, default_rules
    )
    return publish_table(changed_payments, output_dir, "rerate_payments")


def backdated_rule_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute fee corrections for rules recorded after the payments they cover were received."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    return corrections.backdating_corrections(payments, book)


def _split_by_received_at(
    payments: DataFrame, since: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split payments into those received before ``since`` and the rest (including null timestamps)."""
    cutoff = timestamp_literal(since)
    return (
        payments.filter(f"received_at < {cutoff}"),
        payments.filter(f"received_at >= {cutoff} OR received_at IS NULL"),
    )
