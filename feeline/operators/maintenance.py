"""Incremental maintenance of stored tables. Every step is idempotent and safe to interrupt."""

import json

from pyspark.sql import DataFrame

from feeline.frames import anti_join, project, union_all
from feeline.functions.dates import month_start
from feeline.operators.columns import CUSTOMER_METHOD_KEYS, PAYMENT_COLUMNS
from feeline.operators.corrections import (
    affected_ranges,
    apply_edits,
    latest_deliveries,
    latest_edits,
)
from feeline.operators.intervals import COARSE_BINS, join_point_in_range
from feeline.operators.price_book import PriceBook
from feeline.operators.rating import rate_rows
from feeline.operators.segments import build_coverage_segments, get_rule_ranges
from feeline.sources.layouts import BY_PAYMENT_ID
from feeline.sources.merge import read_rows_by_keys, upsert
from feeline.sources.scratch import stage_to_parquet
from feeline.sources.tables import NULL_PARTITION_VALUE, Table


def merge_payments(table: Table, batch: DataFrame) -> None:
    """Upsert a batch of payments into a table that has one row per ``payment_id``.

    The table is partitioned by time, and an update may target any earlier payment, so an id index
    stored in the table's directory is used for partition pruning. The index is written first and
    is append-only, so it may list extra partitions but never misses one.
    """

    def build_index_entries(payments: DataFrame) -> DataFrame:
        with_id = payments.filter("payment_id IS NOT NULL")
        return project(with_id, "payment_id", place=table.partitioning.label).distinct()

    index = Table(batch.sparkSession, f"{table.path}/index", BY_PAYMENT_ID)
    if index.exists:
        existing_entries = read_rows_by_keys(index, batch.select("payment_id"))
        partitions = {
            partition
            for (partition,) in existing_entries.select("place").distinct().collect()
        }
        index.append(anti_join(build_index_entries(batch), existing_entries))
    else:
        partitions = None
        index.replace(
            build_index_entries(
                union_all([batch, table.read()]) if table.exists else batch
            )
        )
    upsert(table, batch, ["payment_id"], latest_deliveries, within=partitions)


def merge_edits(table: Table, edits: DataFrame, tag: str | None = None) -> None:
    """Upsert edits into a rule table initialized from ``corrections.as_baseline_edits``."""
    upsert(table, edits, ["pricing_id"], latest_edits, tag)


def rate_all_months(table: Table, payments: DataFrame, book: PriceBook) -> None:
    """Overwrite a table partitioned by payment month with every payment and its fee."""
    table.replace(_with_total_fee(payments, book))


def rerate_affected_months(
    table: Table,
    payments: DataFrame,
    new_payments: DataFrame,
    custom_rules: DataFrame,
    default_rules: DataFrame,
    edits: DataFrame,
    tag: str | None = None,
) -> set[str]:
    """Incrementally refresh the ``rate_all_months`` table and return the recomputed months.

    ``payments`` holds all payments, including ``new_payments``. ``custom_rules`` holds the rules
    before ``edits``. A month is recomputed if it has a new payment, or if any version of an edited
    rule covers one of its payments. Each month is rebuilt from ``payments``, so reruns create no
    duplicates. Nothing is read if the table is already at ``tag``, which identifies these inputs.
    """
    if table.is_at(tag):
        return set()
    ranges = stage_to_parquet(affected_ranges(custom_rules, edits))
    edited_segments = build_coverage_segments(ranges, CUSTOMER_METHOD_KEYS).filter(
        "n_rules > 0"
    )
    candidates = table.read(
        _find_overlapping_months(ranges, table.partitions - {NULL_PARTITION_VALUE})
    )
    affected = join_point_in_range(
        candidates,
        "payment_date",
        edited_segments,
        CUSTOMER_METHOD_KEYS,
        COARSE_BINS,
        "_edited_",
    )
    months = table.partitioning.of(
        new_payments.selectExpr("payment_date").union(
            affected.selectExpr("payment_date")
        )
    )
    if months:
        book = PriceBook.standard(apply_edits(custom_rules, edits), default_rules)
        table.rewrite(
            months,
            _with_total_fee(payments.filter(_build_month_filter(months)), book),
            tag,
        )
    return months


def _find_overlapping_months(rules: DataFrame, months: set[str]) -> set[str]:
    """Return the ``months``, given as month start dates, that overlap any rule's date range."""
    months_expr = f"from_json('{json.dumps(sorted(months))}', 'array<string>')"
    overlaps = f"date(month) >= {month_start('valid_from')} AND date(month) < valid_to"
    matched = get_rule_ranges(rules, CUSTOMER_METHOD_KEYS).selectExpr(
        f"explode(filter({months_expr}, month -> {overlaps}))"
    )
    return {month for (month,) in matched.distinct().collect()}


def _with_total_fee(payments: DataFrame, book: PriceBook) -> DataFrame:
    return rate_rows(payments, book).selectExpr(*PAYMENT_COLUMNS, "total_fee")


def _build_month_filter(months: set[str]) -> str:
    """Build a ``payment_date`` predicate with a lower bound so the scan can skip older files."""
    date_literals = [
        f"DATE'{month}'" for month in sorted(months - {NULL_PARTITION_VALUE})
    ]
    predicates = ["payment_date IS NULL"] if NULL_PARTITION_VALUE in months else []
    if date_literals:
        dates_sql = ", ".join(date_literals)
        predicates.append(
            f"payment_date >= array_min(array({dates_sql}))"
            f" AND {month_start('payment_date')} IN ({dates_sql})"
        )
    return " OR ".join(predicates)
