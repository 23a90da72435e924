"""Streaming jobs that maintain custom pricing tables from versions and edits arriving in any order.

Each table is partitioned by its lookup key, so a micro-batch reads only the buckets it affects.
"""

from datetime import date

from pyspark.sql import DataFrame

from feeline.frames import anti_join
from feeline.operators.changes import change_events
from feeline.operators.columns import CUSTOMER_METHOD_KEYS, RANGE_COLUMNS, RATE_COLUMNS
from feeline.operators.corrections import (
    as_baseline_edits,
    latest_edits,
    drop_deleted_rules,
)
from feeline.operators.maintenance import merge_edits
from feeline.operators.price_book import RuleSource
from feeline.sources.layouts import BY_PAIR, BY_RULE_ID
from feeline.sources.merge import replace_keys, read_rows_by_keys
from feeline.sources.scratch import cached
from feeline.sources.tables import Partitioning
from feeline.streaming.base import MicroBatchJob

_RULE_COLUMNS = (*CUSTOMER_METHOD_KEYS, "pricing_id", *RANGE_COLUMNS, *RATE_COLUMNS)


class ChangeEvents(MicroBatchJob):
    """Maintains the change events for all rule versions received so far.

    A backdated version can insert, update or delete the next version's event, so each micro-batch
    recomputes the events for the affected timelines and writes the difference.
    """

    def __init__(
        self, custom: DataFrame, output_dir: str, partitioning: Partitioning = BY_PAIR
    ):
        super().__init__(
            custom.selectExpr(
                "pricing_id", *CUSTOMER_METHOD_KEYS, "starts_at", *RATE_COLUMNS
            ),
            output_dir,
        )
        self.versions = self._table("versions", partitioning)
        self.events = self._table("events", partitioning)

    def process(self, batch_df: DataFrame, commit_tag: str | None) -> None:
        self.versions.append(batch_df, commit_tag)
        affected_keys = batch_df.selectExpr(*CUSTOMER_METHOD_KEYS)
        timelines = read_rows_by_keys(self.versions, affected_keys)
        replace_keys(self.events, affected_keys, change_events(timelines), commit_tag)

    def result(self) -> DataFrame:
        return self.events.read()


class ActivePrices(MicroBatchJob):
    """Maintains the custom rule active on ``as_of`` for each customer and payment method.

    The tables are initialized from ``custom`` on the first run; later runs read only the edits.
    Rules are stored twice: by id, to look up the customer/method pair an edit affects, and by
    pair, to read that pair's timeline.
    """

    def __init__(
        self,
        edits: DataFrame,
        custom: DataFrame,
        as_of: date,
        output_dir: str,
        partitioning: Partitioning = BY_PAIR,
        id_partitioning: Partitioning = BY_RULE_ID,
    ):
        super().__init__(edits.selectExpr(*_RULE_COLUMNS, "edit_id", "op"), output_dir)
        self._as_of = as_of
        self.rules = self._table("rules", id_partitioning)
        self.timelines = self._table("timelines", partitioning)
        self.prices = self._table("prices", partitioning)
        if not self.rules.exists:
            self.prices.replace(self._in_force(custom))
            self.timelines.replace(custom.selectExpr(*_RULE_COLUMNS))
            self.rules.replace(as_baseline_edits(custom.selectExpr(*_RULE_COLUMNS)))

    def process(self, batch_df: DataFrame, commit_tag: str | None) -> None:
        # Update the rules table last: the merge overwrites a rule's previous customer/method pair.
        edited_ids = batch_df.selectExpr("pricing_id")
        with cached(
            read_rows_by_keys(self.rules, edited_ids).unionByName(batch_df)
        ) as versions:
            affected_keys = versions.selectExpr(*CUSTOMER_METHOD_KEYS)
            unedited_rules = anti_join(
                read_rows_by_keys(self.timelines, affected_keys), edited_ids
            )
            latest_rules = drop_deleted_rules(latest_edits(versions)).selectExpr(
                *_RULE_COLUMNS
            )
            with cached(unedited_rules.unionByName(latest_rules)) as timelines:
                replace_keys(
                    self.prices, affected_keys, self._in_force(timelines), commit_tag
                )
                replace_keys(self.timelines, affected_keys, timelines, commit_tag)
        merge_edits(self.rules, batch_df, commit_tag)

    def _in_force(self, rules: DataFrame) -> DataFrame:
        active_rules = RuleSource.custom(rules).winners_on(
            self._as_of, ("ends_at", *RATE_COLUMNS)
        )
        return active_rules.selectExpr(*_RULE_COLUMNS)

    def result(self) -> DataFrame:
        return self.prices.read()
