"""Streaming jobs for the raw payment feed. Invalid messages go to a quarantine table."""

from pyspark.sql import DataFrame

from feeline.frames import extend, project, struct_of, summarize, union_all
from feeline.operators.columns import PAYMENT_COLUMNS
from feeline.operators.feed import (
    ACCEPTED,
    accepted_payments,
    parse_messages,
    rejected_messages,
)
from feeline.operators.price_book import PriceBook
from feeline.operators.rating import rate_rows
from feeline.sources.layouts import BY_RECEIVED_DAY
from feeline.sources.merge import replace_keys
from feeline.sources.scratch import cached
from feeline.sources.tables import Partitioning
from feeline.streaming.base import MicroBatchJob, StatefulJob, collect_seen_partitions


def _parse_and_prune_payload(feed_df: DataFrame) -> DataFrame:
    """Parse the feed, keeping the large raw payload only for quarantined messages."""
    return extend(parse_messages(feed_df), payload=f"IF({ACCEPTED}, NULL, payload)")


class FeedIngestion(MicroBatchJob):
    """Appends every accepted message to a typed payments table, without deduplicating."""

    def __init__(self, feed_df: DataFrame, folder: str):
        super().__init__(_parse_and_prune_payload(feed_df), folder)
        self.payments = self._table("payments")
        self.quarantine = self._table("quarantine")

    def process(self, batch_df: DataFrame, tag: str | None) -> None:
        with cached(batch_df):
            self.quarantine.append(rejected_messages(batch_df), tag)
            self.payments.append(accepted_payments(batch_df), tag)

    def result(self) -> DataFrame:
        messages_df = union_all(
            [extend(self.payments.read(), status="'ok'"), self.quarantine.read()]
        )
        return messages_df.selectExpr("message_id", "status", *PAYMENT_COLUMNS)


class FeedRating(StatefulJob):
    """Maintains one rated row per payment, from the accepted message with the highest id.

    State holds that message and the partitions that may contain the payment's row, so each batch
    can prune the rest. It grows with the number of payments, as amendments can arrive at any time.
    """

    def __init__(
        self,
        feed_df: DataFrame,
        price_book: PriceBook,
        folder: str,
        partitioning: Partitioning = BY_RECEIVED_DAY,
    ):
        parsed_df = _parse_and_prune_payload(feed_df)
        latest_df = summarize(
            accepted_payments(parsed_df),
            ["payment_id"],
            latest=f"max({struct_of('message_id', 'received_at', *PAYMENT_COLUMNS)})",
            seen_in=f"collect_set({partitioning.label})",
        )
        updates_df = project(latest_df, "latest.*", "seen_in", status="'ok'")
        super().__init__(union_all([updates_df, rejected_messages(parsed_df)]), folder)
        self._book = price_book.staged()
        self.fees = self._table("fees", partitioning)
        self.quarantine = self._table("quarantine")

    def process(self, batch_df: DataFrame, tag: str | None) -> None:
        self.quarantine.append(rejected_messages(batch_df), tag)
        payments_df = accepted_payments(batch_df)
        rated_df = rate_rows(payments_df, self._book.narrowed_to(payments_df))
        fees_df = rated_df.selectExpr(
            *PAYMENT_COLUMNS, "message_id", "total_fee", "received_at"
        )
        keys_df = payments_df.selectExpr("payment_id")
        replace_keys(
            self.fees, keys_df, fees_df, tag, within=collect_seen_partitions(batch_df)
        )

    def result(self) -> DataFrame:
        return self.fees.read()
