"""Merge rows into a partitioned table by key.

A merge scans only the partitions that can contain the incoming keys and rewrites only those with
affected rows. Rows with new keys are appended as new files.
"""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from feeline.frames import semi_join, anti_join, union_all
from feeline.sources.scratch import cached
from feeline.sources.tables import Table


def read_rows_by_keys(
    table: Table, keys: DataFrame, within: Collection[str] | None = None
) -> DataFrame:
    """Read the rows of ``table`` that match ``keys``.

    ``within`` limits the scan to partitions known to contain all matching rows. If it is omitted,
    partitions are pruned when the table is partitioned by these keys; otherwise the full table
    is scanned.
    """
    partition_source_cols = set(
        re.findall(r"\w+", table.partitioning.expression)
    ) & set(table.read(()).columns)
    if within is None and partition_source_cols <= set(keys.columns):
        within = table.partitioning.of(keys)
    return semi_join(table.read(within), keys)


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    tag: str | None = None,
    within: Collection[str] | None = None,
) -> None:
    """Upsert ``rows``, using ``merge_fn`` to reduce incoming and matching rows to one per key.

    For ``within``, see ``read_rows_by_keys``.
    """
    if table.is_at(tag):
        return
    if not table.exists:
        table.replace(merge_fn(rows), tag)
        return
    keys_df = rows.select(*keys)
    affected_partitions = table.partitioning.of(
        read_rows_by_keys(table, keys_df, within)
    )
    merged_df = merge_fn(
        union_all([read_rows_by_keys(table, keys_df, affected_partitions), rows])
    )
    table.rewrite(
        affected_partitions,
        union_all([anti_join(table.read(affected_partitions), keys_df), merged_df]),
        tag,
    )


def replace_keys(
    table: Table,
    keys: DataFrame,
    rows: DataFrame,
    tag: str | None = None,
    within: Collection[str] | None = None,
) -> None:
    """Replace all existing rows that match ``keys`` with ``rows``, which must be distinct.

    Unchanged rows do not trigger a rewrite. For ``within``, see ``read_rows_by_keys``.
    """
    if table.is_at(tag):
        return
    if not table.exists:
        table.replace(rows, tag)
        return
    with cached(read_rows_by_keys(table, keys, within)) as existing_df, cached(
        rows
    ) as incoming_df:
        deletes_df = anti_join(existing_df, incoming_df)
        inserts_df = anti_join(incoming_df, existing_df)
        affected_partitions = table.partitioning.of(deletes_df)
        table.rewrite(
            affected_partitions,
            anti_join(table.read(affected_partitions), deletes_df).unionByName(
                inserts_df
            ),
            tag,
        )
