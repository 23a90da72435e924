"""Skew-aware windows, joins and sorts.

Aggregations reduce a large group before the shuffle, but windows and joins send all of its rows
to one task. These operators therefore detect hot keys first. Other keys use the standard plan,
which costs one shuffle, while hot keys are split across tasks. Both paths are exact, so the
choice never affects the result.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc, desc_nulls_last, expr

from feeline.frames import (
    ROWS_BEFORE_CURRENT,
    columns_except,
    extend,
    over,
    project,
    struct_of,
    summarize,
    with_session_conf,
)
from feeline.functions.search import bucket_index
from feeline.operators.sizes import is_broadcastable, count_source_rows
from feeline.sources.scratch import cached, stage_to_parquet

# Sets a fixed hot key row threshold, overriding the one derived from the table size.
HOT_KEY_ROWS_SETTING = "spark.feeline.hotKeyRows"
# Lower bound on the derived threshold: any task can handle this many narrow rows.
MIN_HOT_KEY_ROWS = 500_000

# Expected number of sampled rows for a key that is exactly at the threshold.
_HOT_KEY_SAMPLE_HITS = 100
# Maximum number of rows to broadcast when joining hot keys.
_MAX_SENT_ROWS = 500_000
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8
_BLOCKS_PER_DAY = 1024
_COPIES_PER_CHUNK = 10_000
# Maximum number of 64-bit words in the duplicate key Bloom filter, regardless of table size.
_FILTER_WORDS = 2**18

_log = logging.getLogger(__name__)


def hot_key_filter(
    rows: DataFrame, keys: Sequence[str], min_rows: int = MIN_HOT_KEY_ROWS
) -> str | None:
    """Return a SQL predicate matching rows with hot keys, or None if there are none.

    A key is hot if it has more than ``min_rows`` rows and would fill over half of an average
    shuffle partition. There are therefore fewer than two hot keys per partition at any scale.

    Row counts are estimated from a small sample of the key columns. The estimate only selects
    the execution path for a key; every row is processed either way.
    """
    if not keys or rows.isStreaming:
        return None
    conf = rows.sparkSession.conf
    total_rows = count_source_rows(rows)
    fixed_threshold = conf.get(HOT_KEY_ROWS_SETTING, None)
    max_hot_keys = 2 * int(conf.get("spark.sql.shuffle.partitions"))
    threshold = (
        int(fixed_threshold)
        if fixed_threshold
        else max(min_rows, total_rows // max_hot_keys)
    )
    if total_rows <= threshold:
        return None
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
    key_hash = f"xxhash64({', '.join(keys)})"
    group_sizes = (
        project(rows, digest=key_hash).sample(fraction, seed=0).rollup("digest").count()
    )
    large_groups = group_sizes.filter(f"count > {threshold * fraction}").orderBy(
        desc("count")
    )
    # An upstream step may have fanned out the source rows, so compare against the sample size.
    counts = dict(
        large_groups.collect() if fixed_threshold else large_groups.take(max_hot_keys)
    )
    sample_size = counts.pop(None, 0)
    hot_hashes = sorted(
        value
        for value, count in counts.items()
        if fixed_threshold or count * max_hot_keys > sample_size
    )
    if not hot_hashes:
        return None
    _log.info(
        "%d groups by %s have over %d rows and will be split",
        len(hot_hashes),
        keys,
        threshold,
    )
    return f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"


@contextmanager
def shared_traffic(rows: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
    """Yield a cached sample of ``rows`` to pass as ``traffic``, so hot key checks share one scan.

    ``columns`` are sampled as in ``hot_key_filter``, and the threshold is scaled down to match.
    Unless the threshold is fixed, the sample has at most about 200 rows per shuffle partition.
    It is cached only within the ``with`` block, but plans built there can still run afterwards.
    """
    conf = rows.sparkSession.conf
    total_rows = count_source_rows(rows)
    max_hot_keys = 2 * int(conf.get("spark.sql.shuffle.partitions"))
    threshold = int(
        conf.get(HOT_KEY_ROWS_SETTING, None)
        or max(MIN_HOT_KEY_ROWS, total_rows // max_hot_keys)
    )
    if total_rows <= threshold:
        yield rows
        return
    sample_threshold = min(threshold, _HOT_KEY_SAMPLE_HITS)
    with cached(
        rows.selectExpr(*columns).sample(sample_threshold / threshold, seed=0)
    ) as sample:
        yield with_session_conf(sample, {HOT_KEY_ROWS_SETTING: str(sample_threshold)})


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    prefix: str,
    hot_filter: str | None,
    conditions: Sequence[str] = (),
    how: Literal["inner", "left"] = "left",
    spread_by: str = "0",
) -> DataFrame:
    """Join on ``keys`` and ``conditions``, adding ``prefix`` to the column names of ``other``.

    Rows matching ``hot_filter``, a predicate from ``hot_key_filter``, get their matches from a
    broadcast join. They then pass through the shuffle salted by input partition and ``spread_by``,
    so even exact duplicates are distributed and ``rows`` is scanned only once. If the hot keys
    have too many matches to broadcast, their rows are salted and the matches are replicated for
    each salt.
    """

    def join_prefixed(
        left: DataFrame, right: DataFrame, join_keys: Sequence[str], join_type: str
    ) -> DataFrame:
        predicates = [*(f"{key} = {prefix}{key}" for key in join_keys), *conditions]
        renamed = right.toDF(*(f"{prefix}{name}" for name in right.columns))
        return left.join(renamed, expr(" AND ".join(predicates)), join_type)

    if not hot_filter:
        return join_prefixed(rows, other, keys, how)
    hot_matches = stage_to_parquet(other.filter(hot_filter))
    salt_expr = f"hash({spread_by}, spark_partition_id())"
    if count_source_rows(hot_matches) > _MAX_SENT_ROWS:
        n_salts = _choose_salt_count(rows, hot_matches)
        salted = extend(
            rows, _spread=f"IF({hot_filter}, pmod({salt_expr}, {n_salts}), 0)"
        )
        replicated = extend(
            other, _spread=f"explode(sequence(0, IF({hot_filter}, {n_salts - 1}, 0)))"
        )
        return join_prefixed(salted, replicated, [*keys, "_spread"], how).drop(
            "_spread", f"{prefix}_spread"
        )
    left_columns = columns_except(rows, [])
    right_columns = [f"{prefix}{name}" for name in other.columns]
    broadcast_joined = project(
        join_prefixed(rows, broadcast(hot_matches), keys, "left"),
        *left_columns,
        _sent=struct_of(*right_columns),
        _spread=f"IF({hot_filter}, {salt_expr}, 0)",
    )
    joined = project(
        join_prefixed(
            broadcast_joined,
            extend(other, _spread=f"IF({hot_filter}, NULL, 0)"),
            [*keys, "_spread"],
            "left",
        ),
        *left_columns,
        **{name: f"coalesce(_sent.{name}, {name})" for name in right_columns},
    )
    return joined if how == "left" else joined.filter(f"{prefix}{keys[0]} IS NOT NULL")


def _choose_salt_count(rows: DataFrame, hot_matches: DataFrame) -> int:
    """Return enough salts to fill all partitions, or fewer if replicas would outnumber ``rows``."""
    target_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        _SALTS_PER_PARTITION,
        min(target_salts, count_source_rows(rows) // count_source_rows(hot_matches)),
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    min_rows: int = MIN_HOT_KEY_ROWS,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Left join the non-key columns of ``lookup``, which must have at most one row per ``key``.

    A small lookup is broadcast; a large one relies on ``join_salted`` to handle skew. Hot keys are
    detected in ``rows``, or in ``traffic``, an optional table with the same keys that is cheaper
    to scan.
    """
    lookup_columns = {name: f"_found_{name}" for name in lookup.columns if name != key}
    if is_broadcastable(lookup):
        lookup, hot_filter = broadcast(lookup), None
    else:
        hot_filter = hot_key_filter(
            rows if traffic is None else traffic, [key], min_rows
        )
    joined = join_salted(
        rows, lookup, [key], "_found_", hot_filter, spread_by=spread_by
    )
    return project(joined, *columns_except(rows, lookup_columns), **lookup_columns)


def preaggregate_hot_keys(
    rows: DataFrame, keys: Sequence[str], preaggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``preaggregate`` to rows with hot keys, ahead of a window partitioned by ``keys``.

    Other rows pass through unchanged, as pre-aggregating them would cost a shuffle for little gain.
    """
    hot_filter = hot_key_filter(rows, keys)
    return (
        rows.filter(f"NOT {hot_filter}").unionByName(
            preaggregate(rows.filter(hot_filter))
        )
        if hot_filter
        else rows
    )


def split_possible_duplicates(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a null or definitely unique ``key``, and possible duplicates.

    Only key hashes are shuffled. Duplicate hashes are added to a Bloom filter of bounded size,
    which is broadcast. As the filter fills, more unique keys land in the second DataFrame as false
    positives, but a duplicate key never lands in the first. ``rows`` is scanned once to build the
    filter and once for each output.
    """

    def word_index_expr(hash_expr: str) -> str:
        return f"pmod(shiftright({hash_expr}, 18), {_FILTER_WORDS})"

    def bit_mask_expr(hash_expr: str) -> str:
        positions = (
            f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (0, 6, 12)
        )
        return f"({' | '.join(f'shiftleft(1L, {position})' for position in positions)})"

    key_hash = f"xxhash64({key})"
    has_key = f"{key} IS NOT NULL"
    counts = summarize(
        rows.filter(has_key), [f"{key_hash} AS digest"], n_rows="count(*)"
    )
    bloom_filter = summarize(
        counts.filter("n_rows > 1"),
        [f"{word_index_expr('digest')} AS _word"],
        _bits=f"bit_or({bit_mask_expr('digest')})",
    )
    joined = rows.join(
        broadcast(stage_to_parquet(bloom_filter)),
        expr(f"_word = {word_index_expr(key_hash)}"),
        "left",
    )
    maybe_duplicate = f"({has_key} AND (coalesce(_bits, 0) & {bit_mask_expr(key_hash)}) = {bit_mask_expr(key_hash)})"
    input_columns = columns_except(rows, [])
    return joined.filter(f"NOT {maybe_duplicate}").selectExpr(
        *input_columns
    ), joined.filter(maybe_duplicate).selectExpr(*input_columns)


def with_group_totals(
    rows: DataFrame,
    key: str,
    aggregates: Mapping[str, str],
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    min_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Add the named per-key ``aggregates`` to each row, or null if the row's key is null.

    ``enrich`` first adds the columns that the aggregates need. It is a separate step so that hot
    key detection does not have to run it. Rows with hot keys are never shuffled: their totals are
    aggregated separately and attached with a broadcast join.
    """
    # Rows with a null key belong to no group, so salt them by a hash of their contents.
    salted = rows.selectExpr("*", f"IF({key} IS NULL, hash(*), 0) AS _salt")
    hot_filter = hot_key_filter(salted, [key, "_salt"], min_rows)
    enriched = enrich(salted) if enrich else salted
    window = over([key, "_salt"])
    totals = {
        name: f"IF({key} IS NULL, NULL, {agg} {window})"
        for name, agg in aggregates.items()
    }
    if not hot_filter:
        return extend(enriched, **totals).drop("_salt")
    hot_rows = enriched.filter(hot_filter)
    # Safe to broadcast: one row per hot key, so fewer than two per shuffle partition.
    hot_result = hot_rows.join(
        broadcast(summarize(hot_rows, [key], **aggregates)), key, "left"
    )
    return (
        extend(enriched.filter(f"NOT {hot_filter}"), **totals)
        .unionByName(hot_result)
        .drop("_salt")
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], day: str, tiebreak: str, fields: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``fields`` from the key's preceding row, null for the first.

    Rows are ordered by the date ``day``, nulls last, then by the numeric ``tiebreak``.
    """
    value = struct_of(*fields)
    lag_expr = f"lag({value}) {over(keys, f'{day} NULLS LAST, {tiebreak}')}"
    hot_filter = hot_key_filter(rows, keys)
    if not hot_filter:
        return extend(rows, previous=lag_expr)
    hot_rows = rows.filter(hot_filter)
    bucket = bucket_index(tiebreak, _estimate_quantiles(hot_rows, tiebreak))
    bucketed = extend(hot_rows, _block=_block(keys, day, bucket))
    hot_result = project(
        bucketed.join(
            _aggregate_preceding_blocks(
                bucketed, f"max_by({value}, {tiebreak})", fold="last"
            ),
            "_block",
        ),
        *columns_except(rows, ["previous"]),
        previous=f"coalesce(lag({value}) {over(['_block'], tiebreak)}, _carried)",
    )
    return extend(rows.filter(f"NOT {hot_filter}"), previous=lag_expr).unionByName(
        hot_result
    )


def with_exclusive_running_total(
    rows: DataFrame, keys: Sequence[str], day: str, tiebreak: str, amount: str
) -> DataFrame:
    """Add ``total_before``: the sum of ``amount`` over the key's strictly earlier rows, or 0.

    Rows are ordered by the date ``day``, nulls last, then by ``tiebreak``, a non-null integer.
    Tied rows are excluded from each other's totals.

    Hot keys are windowed per day and offset by the total of the preceding days. A day that is
    still too large is split at quantiles of ``tiebreak``.
    """
    order = f"{day} NULLS LAST, {tiebreak}"

    def exclusive_sum_expr(*partition_keys: str) -> str:
        frames = (
            f"RANGE {frame_start}"
            for frame_start in ("UNBOUNDED PRECEDING", "CURRENT ROW")
        )
        return " - ".join(
            f"coalesce(sum({amount}) {over(partition_keys, order, frame)}, 0)"
            for frame in frames
        )

    hot_filter = hot_key_filter(rows, keys)
    if not hot_filter:
        return extend(rows, total_before=exclusive_sum_expr(*keys))
    bucket = salt = "0"
    if hot_day_filter := hot_key_filter(rows, [*keys, day]):
        # A heavily repeated tiebreak value is always a quantile boundary and gets its own block.
        # Tied rows are excluded from each other's totals, so that block can safely be salted.
        boundaries = _estimate_quantiles(rows.filter(hot_day_filter), tiebreak)
        on_boundary = (
            f"{tiebreak} IN ({', '.join(f'{boundary}L' for boundary in boundaries)})"
        )
        bucket = f"IF({hot_filter} AND {hot_day_filter}, 2 * {bucket_index(tiebreak, boundaries)} - int({on_boundary}), 0)"
        salt = f"IF({hot_filter} AND {hot_day_filter} AND {on_boundary}, spark_partition_id(), 0)"
    bucketed = extend(
        rows, _block=_block(keys, f"IF({hot_filter}, {day}, NULL)", bucket), _deal=salt
    )
    offsets = stage_to_parquet(
        _aggregate_preceding_blocks(
            bucketed.filter(hot_filter), f"sum({amount})", fold="sum"
        )
    )
    return project(
        join_lookup(bucketed, offsets, "_block", spread_by=tiebreak),
        *columns_except(rows, ["total_before"]),
        total_before=f"coalesce(_carried, 0) + {exclusive_sum_expr('_block', '_deal')}",
    )


def _block(keys: Sequence[str], day: str, bucket: str) -> str:
    """Build a struct identifying a block of consecutive rows that can be windowed independently."""
    return struct_of(f"{struct_of(*keys)} AS key", f"{day} AS day", f"{bucket} AS part")


def _estimate_quantiles(rows: DataFrame, number: str) -> list[int]:
    probabilities = ", ".join(
        f"{i / _BLOCKS_PER_DAY}D" for i in range(1, _BLOCKS_PER_DAY)
    )
    (quantiles,) = rows.selectExpr(
        f"approx_percentile({number}, array({probabilities}))"
    ).first()
    return sorted(set(quantiles or []))


def _aggregate_preceding_blocks(
    bucketed: DataFrame, block_agg: str, fold: str
) -> DataFrame:
    """Return ``_carried`` per ``_block``: ``fold`` over ``block_agg`` of the key's prior blocks."""
    preceding_window = over(
        ["_block.key"], "_block.day NULLS LAST, _block.part", ROWS_BEFORE_CURRENT
    )
    summaries = summarize(bucketed, ["_block"], _summary=block_agg)
    return project(summaries, "_block", _carried=f"{fold}(_summary) {preceding_window}")


def sort_with_salt(
    rows: DataFrame, *columns: str, descending: bool = False
) -> DataFrame:
    """Sort globally, nulls last, with a salt so that equal sort keys can span multiple tasks."""
    direction = desc_nulls_last if descending else asc_nulls_last
    salted = rows.selectExpr("*", "spark_partition_id() AS _salt")
    return salted.orderBy(*map(direction, columns), "_salt").drop("_salt")


def repeat_rows(
    rows: DataFrame, count_column: str, number: str | None = None
) -> DataFrame:
    """Replicate each row by the positive count in ``count_column``, in chunks spread across tasks.

    ``number`` optionally names an output column for each copy's 1-based index.
    """
    chunks = extend(
        rows, _first=f"explode(sequence(1L, {count_column}, {_COPIES_PER_CHUNK}L))"
    )
    chunk_end = f"least({count_column}, _first + {_COPIES_PER_CHUNK - 1})"
    repartitioned = chunks.repartition(*columns_except(chunks, []))
    replicated = extend(
        repartitioned, **{number or "_copy": f"explode(sequence(_first, {chunk_end}))"}
    )
    return replicated.drop(count_column, "_first", "_copy")
