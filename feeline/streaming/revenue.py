"""Streaming revenue aggregation and billing reconciliation.

Both jobs must handle arbitrarily late data, so they use no watermark and their state grows with
the number of payments. ``StatefulJob`` keeps that state on disk.
"""

from pyspark.sql import DataFrame

from feeline.frames import extend, summarize, union_all
from feeline.functions.money import VOLUME_TOTAL, sum_or_zero
from feeline.operators.columns import METHOD_KEYS, PAYMENT_COLUMNS
from feeline.operators.price_book import PriceBook
from feeline.operators.rating import rate_rows
from feeline.operators.revenue import aggregate_daily_revenue
from feeline.sources.layouts import BY_PAYMENT_YEAR, BY_RECEIVED_WEEK
from feeline.sources.merge import replace_keys, upsert
from feeline.sources.scratch import cached
from feeline.sources.tables import Partitioning
from feeline.streaming.base import StatefulJob, collect_seen_partitions

_DAILY_GROUP_KEYS = ("payment_date", *METHOD_KEYS)
_MICROS_PER_HOUR = 3_600_000_000


class DailyRevenue(StatefulJob):
    """Maintains totals per payment date and method, dropping duplicates and including late data."""

    def __init__(self, payments: DataFrame, price_book: PriceBook, folder: str):
        # ``dropDuplicates`` tracks seen payments in its state. On its own it would shuffle every
        # duplicate of a payment to one task, so pre-aggregate to avoid skew.
        aggregated_df = summarize(
            payments.filter("payment_date IS NOT NULL"),
            PAYMENT_COLUMNS,
            n_copies="count(*)",
        )
        super().__init__(aggregated_df.dropDuplicates(list(PAYMENT_COLUMNS)), folder)
        self._book = price_book.staged()
        self.totals = self._table("daily_totals", BY_PAYMENT_YEAR)

    def process(self, batch_df: DataFrame, tag: str | None) -> None:
        # Detect hot keys on the cached batch, so skew detection does not have to run a join.
        price_book = self._book.narrowed_to(batch_df).expecting(batch_df)
        with cached(
            aggregate_daily_revenue(rate_rows(batch_df, price_book))
        ) as batch_totals_df:
            upsert(
                self.totals, batch_totals_df, _DAILY_GROUP_KEYS, _sum_daily_totals, tag
            )

    def result(self) -> DataFrame:
        return self.totals.read()


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    return summarize(
        totals,
        _DAILY_GROUP_KEYS,
        n_payments="sum(n_payments)",
        n_unpriced="sum(n_unpriced)",
        total_volume=sum_or_zero("total_volume", VOLUME_TOTAL),
        total_fee=sum_or_zero("total_fee"),
    )


class UnbilledPayments(StatefulJob):
    """Tracks payments that have no billing line yet or were first billed after the grace period.

    State holds the partitions that may contain a payment's finding, so each batch prunes the rest.
    """

    def __init__(
        self,
        payments: DataFrame,
        billed_fees: DataFrame,
        folder: str,
        grace_hours: int = 168,
        partitioning: Partitioning = BY_RECEIVED_WEEK,
    ):
        events_df = union_all(
            [
                payments.selectExpr("payment_id", "received_at"),
                billed_fees.selectExpr("payment_id", "billed_at"),
            ]
        )
        first_events_df = summarize(
            events_df.filter("payment_id IS NOT NULL"),
            ["payment_id"],
            received_at="min(received_at)",
            billed_at="min(billed_at)",
            seen_in=f"collect_set({partitioning.label})",
        )
        super().__init__(first_events_df, folder)
        self._grace_micros = grace_hours * _MICROS_PER_HOUR
        self.findings = self._table("findings", partitioning)

    def process(self, batch_df: DataFrame, tag: str | None) -> None:
        status_expr = f"""
            CASE WHEN billed_at IS NULL THEN 'missing'
                 WHEN unix_micros(billed_at) - unix_micros(received_at) > {self._grace_micros}
                 THEN 'late' END
        """
        classified_df = extend(
            batch_df.filter("received_at IS NOT NULL"), status=status_expr
        )
        findings_df = classified_df.filter("status IS NOT NULL").drop("seen_in")
        keys_df = classified_df.selectExpr("payment_id")
        replace_keys(
            self.findings,
            keys_df,
            findings_df,
            tag,
            within=collect_seen_partitions(classified_df),
        )

    def result(self) -> DataFrame:
        return self.findings.read()
