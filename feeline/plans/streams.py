"""Structured Streaming jobs that read from file sources.

Each job processes all available input, stops, and returns the stored output. Rerunning with the
same ``output_dir`` processes only new files. To run a job continuously, call ``start`` on its
class in ``feeline.streaming``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feeline.operators.columns import FEE_COLUMNS
from feeline.plans.inputs import read_book
from feeline.sources.inputs import read_input, stream_input
from feeline.sources.schemas import (
    BILLED_FEES,
    CUSTOM_PRICING,
    DEFAULT_PRICING,
    PAYMENT_FEED,
    PAYMENTS,
    PRICING_EDITS,
)
from feeline.sources.tables import resolve_output_folder
from feeline.streaming.feed import FeedIngestion, FeedRating
from feeline.streaming.rating import LiveRuleRating, PaymentRating
from feeline.streaming.revenue import DailyRevenue, UnbilledPayments
from feeline.streaming.rules import ActivePrices, ChangeEvents

FILES_PER_BATCH = 1000


def rate_payment_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Rate a payment stream using the rule active on each payment's date."""
    [book] = read_book(spark, input_dir)
    payments = stream_input(spark, input_dir, PAYMENTS, files_per_batch)
    job = PaymentRating(
        payments,
        book,
        f"{resolve_output_folder(spark, output_dir)}/rate_payment_stream",
    )
    return job.drain().selectExpr(
        "payment_id", "total_volume", "priority_name", *FEE_COLUMNS
    )


def rate_stream_live_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream payments and custom rules, rating each payment with the rules known at its arrival."""
    job = LiveRuleRating(
        stream_input(spark, input_dir, PAYMENTS, files_per_batch),
        stream_input(spark, input_dir, CUSTOM_PRICING, files_per_batch),
        read_input(spark, input_dir, DEFAULT_PRICING),
        f"{resolve_output_folder(spark, output_dir)}/rate_stream_live_rules",
    )
    return job.drain().selectExpr(
        "payment_id", "total_volume", "priority_name", "pricing_id", "total_fee"
    )


def ingest_payment_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse raw payment messages into typed rows and quarantine those that fail validation."""
    feed = stream_input(spark, input_dir, PAYMENT_FEED, files_per_batch)
    return FeedIngestion(
        feed, f"{resolve_output_folder(spark, output_dir)}/ingest_payment_feed"
    ).drain()


def rate_feed_upserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Rate raw payment messages and upsert by payment ID, so amendments replace earlier fees."""
    [book] = read_book(spark, input_dir)
    feed = stream_input(spark, input_dir, PAYMENT_FEED, files_per_batch)
    job = FeedRating(
        feed, book, f"{resolve_output_folder(spark, output_dir)}/rate_feed_upserts"
    )
    return job.drain().drop("received_at")


def stream_daily_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate daily revenue per method, deduplicating payments and including late arrivals."""
    [book] = read_book(spark, input_dir)
    payments = stream_input(spark, input_dir, PAYMENTS, files_per_batch)
    job = DailyRevenue(
        payments,
        book,
        f"{resolve_output_folder(spark, output_dir)}/stream_daily_revenue",
    )
    return job.drain()


def stream_unbilled_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    grace_hours: int = 168,
) -> DataFrame:
    """Reconcile payment and billing streams to find payments not billed within the grace period."""
    job = UnbilledPayments(
        stream_input(spark, input_dir, PAYMENTS, files_per_batch),
        stream_input(spark, input_dir, BILLED_FEES, files_per_batch),
        f"{resolve_output_folder(spark, output_dir)}/stream_unbilled_payments",
        grace_hours,
    )
    return job.drain()


def stream_pricing_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain pricing change events, updating them when a backdated rule version arrives."""
    custom = stream_input(spark, input_dir, CUSTOM_PRICING, files_per_batch)
    job = ChangeEvents(
        custom, f"{resolve_output_folder(spark, output_dir)}/stream_pricing_changes"
    )
    return job.drain()


def stream_active_pricing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    as_of: date = date(2024, 12, 31),
) -> DataFrame:
    """Maintain a snapshot of the custom prices active on ``as_of`` from a stream of rule edits."""
    job = ActivePrices(
        stream_input(spark, input_dir, PRICING_EDITS, files_per_batch),
        read_input(spark, input_dir, CUSTOM_PRICING),
        as_of,
        f"{resolve_output_folder(spark, output_dir)}/stream_active_pricing/{as_of}",
    )
    return job.drain()
