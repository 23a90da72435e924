"""Streaming jobs that rate payments as they arrive."""

from pyspark.sql import DataFrame

from feeline.frames import semi_join, anti_join, project, summarize, union_all
from feeline.operators.columns import (
    FEE_COLUMNS,
    CUSTOMER_METHOD_KEYS,
    PAYMENT_COLUMNS,
    RANGE_COLUMNS,
    RATE_COLUMNS,
)
from feeline.operators.corrections import (
    payments_with_backdated_rules,
    rate_as_of_receipt,
)
from feeline.operators.intervals import COARSE_BINS, join_point_in_range
from feeline.operators.price_book import PriceBook
from feeline.operators.rating import rate_rows
from feeline.operators.segments import build_coverage_segments
from feeline.sources.layouts import BY_PAIR, BY_RECEIVED_WEEK
from feeline.sources.scratch import cached
from feeline.sources.tables import Partitioning
from feeline.streaming.base import MicroBatchJob, get_min_timestamp_literal

_ARRIVAL_COLUMNS = (*PAYMENT_COLUMNS, "received_at")
_LOOKUP_KEYS = (*CUSTOMER_METHOD_KEYS, "payment_date")
_RESULT_COLUMNS = ("priority_name", "pricing_id", "total_fee")
_RULE_COLUMNS = (
    "pricing_id",
    *CUSTOMER_METHOD_KEYS,
    *RANGE_COLUMNS,
    *RATE_COLUMNS,
    "recorded_at",
)


class PaymentRating(MicroBatchJob):
    """Rates each payment against static pricing rules and appends it with its fees.

    Payments are rated by payment date, so the job is stateless and accepts arbitrarily late data.
    Each batch is planned separately, so it can filter the rules to its keys and split hot keys.
    """

    def __init__(self, payments: DataFrame, price_book: PriceBook, folder: str):
        super().__init__(payments.selectExpr(*PAYMENT_COLUMNS), folder)
        self._book = price_book.staged()
        self.rated = self._table("rated_payments")

    def process(self, batch_df: DataFrame, tag: str | None) -> None:
        rated_df = rate_rows(batch_df, self._book.narrowed_to(batch_df))
        self.rated.append(
            rated_df.selectExpr(
                *PAYMENT_COLUMNS, "priority_name", "pricing_id", *FEE_COLUMNS
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.rated.read()


class LiveRuleRating(MicroBatchJob):
    """Rates each payment against a stream of rules, using those recorded as of its arrival.

    The two streams can be out of sync. If a rule is processed after payments it should have
    applied to, they are re-rated, so results depend on recorded timestamps, not processing order.
    ``partitioning`` must yield a date derived from ``received_at``, such as its day or week.
    """

    def __init__(
        self,
        payments: DataFrame,
        custom: DataFrame,
        default: DataFrame,
        folder: str,
        partitioning: Partitioning = BY_RECEIVED_WEEK,
        rule_partitioning: Partitioning = BY_PAIR,
    ):
        payment_events_df = project(payments, *_ARRIVAL_COLUMNS, is_rule="false")
        super().__init__(
            union_all(
                [payment_events_df, project(custom, *_RULE_COLUMNS, is_rule="true")]
            ),
            folder,
        )
        self._default = default
        self.rules = self._table("known_rules", rule_partitioning)
        self.rated = self._table("rated_payments", partitioning)

    def process(self, batch_df: DataFrame, tag: str | None) -> None:
        if self.rated.is_at(tag):
            return
        # Every action on a micro-batch rescans all its files. Cache the new rules and only the
        # payments' lookup keys, so the steps before rating share a single scan.
        with cached(
            batch_df.selectExpr(*_RULE_COLUMNS, "payment_date", "is_rule")
        ) as projected_df:
            new_rules_df = projected_df.filter("is_rule").selectExpr(*_RULE_COLUMNS)
            self.rules.append(new_rules_df, tag)

            pending_df, unaffected_dfs = (
                batch_df.filter("NOT is_rule").selectExpr(*_ARRIVAL_COLUMNS),
                [],
            )
            lookup_keys_df = projected_df.filter("NOT is_rule").selectExpr(
                *_LOOKUP_KEYS
            )
            if stale_partitions := self._partitions_that_missed(new_rules_df):
                existing_df = self.rated.read(stale_partitions)
                rule_keys_df = new_rules_df.selectExpr(*CUSTOMER_METHOD_KEYS)
                affected_df = semi_join(existing_df, rule_keys_df)
                pending_df = pending_df.union(affected_df.selectExpr(*_ARRIVAL_COLUMNS))
                lookup_keys_df = lookup_keys_df.union(
                    affected_df.selectExpr(*_LOOKUP_KEYS)
                )
                unaffected_dfs.append(anti_join(existing_df, rule_keys_df))
            rules_df = self.rules.read(self.rules.partitioning.of(lookup_keys_df))
            price_book = PriceBook.standard(rules_df, self._default).narrowed_to(
                lookup_keys_df
            )
            rated_df = rate_rows(
                pending_df, price_book.expecting(lookup_keys_df), terms=["recorded_at"]
            )
            rated_df = rated_df.selectExpr(
                *_ARRIVAL_COLUMNS, *_RESULT_COLUMNS, "recorded_at"
            )
            with cached(rated_df), cached(payments_with_backdated_rules(rated_df)):
                fees_df = rate_as_of_receipt(rated_df, price_book)
                self.rated.rewrite(
                    stale_partitions, union_all([fees_df, *unaffected_dfs]), tag
                )

    def _partitions_that_missed(self, new_rules_df: DataFrame) -> set[str]:
        """Find partitions with payments covered by the new rules and received since their recording."""
        min_recorded_at = self.rated.exists and get_min_timestamp_literal(
            new_rules_df, "recorded_at"
        )
        if not min_recorded_at:
            return set()
        # Partition values are arrival dates, so lower values predate the rules and can be pruned.
        (min_partition,) = self.rated.partitioning.of(
            self.spark.sql(f"SELECT {min_recorded_at} AS received_at")
        )
        candidate_partitions = {
            partition
            for partition in self.rated.partitions
            if partition >= min_partition
        }
        recent_df = self.rated.read(candidate_partitions).filter(
            f"received_at >= {min_recorded_at}"
        )
        first_recorded_df = summarize(
            new_rules_df, CUSTOMER_METHOD_KEYS, known_from="min(recorded_at)"
        )
        segments_df = (
            build_coverage_segments(new_rules_df, CUSTOMER_METHOD_KEYS)
            .filter("n_rules > 0")
            .join(first_recorded_df, list(CUSTOMER_METHOD_KEYS))
        )
        covered_df = join_point_in_range(
            recent_df,
            "payment_date",
            segments_df,
            CUSTOMER_METHOD_KEYS,
            COARSE_BINS,
            "_new_",
        )
        return self.rated.partitioning.of(
            covered_df.filter("received_at >= _new_known_from")
        )

    def result(self) -> DataFrame:
        return self.rated.read()
