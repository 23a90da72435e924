"""Estimate the size of a DataFrame from its sources, without computing it."""

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# Spark's broadcast threshold is meant for compressed files; decoded rows may take this many times
# as much memory.
_DECODED_SIZE_FACTOR = 8


@dataclass(frozen=True)
class _PlanLeaf:
    """A leaf of a logical plan. Two scans of the same unchanged files compare equal."""

    identity: int
    n_bytes: int
    spark: SparkSession = field(compare=False)
    plan: object = field(compare=False)


def count_source_rows(df: DataFrame) -> int:
    """Return the total row count of all sources in the logical plan of ``df``.

    Counts are cached per source. For Parquet, counting reads only the file footers.
    """
    return sum(map(_count_leaf_rows, _get_plan_leaves(df)))


def is_broadcastable(df: DataFrame, growth: int = 1) -> bool:
    """Return whether ``df`` can be broadcast, assuming at most ``growth`` rows per source row.

    Both the source file size and the estimated decoded size are checked against
    ``spark.sql.autoBroadcastJoinThreshold``, so a large but highly compressed table is rejected.
    Sources of unknown size are treated as too large. To check an aggregate by its output size,
    stage it first.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    sources = _get_plan_leaves(df)
    if sum(source.n_bytes for source in sources) * growth > threshold:
        return False
    decoded_bytes = sum(map(_count_leaf_rows, sources)) * df._jdf.schema().defaultSize()
    return decoded_bytes * growth <= threshold * _DECODED_SIZE_FACTOR


def broadcast_if_small(df: DataFrame, growth: int = 1) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise return it unchanged."""
    return broadcast(df) if is_broadcastable(df, growth) else df


def _get_plan_leaves(df: DataFrame) -> list[_PlanLeaf]:
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return [
        _PlanLeaf(
            leaf.semanticHash(), int(leaf.stats().sizeInBytes()), df.sparkSession, leaf
        )
        for leaf in map(leaves.apply, range(leaves.size()))
    ]


@lru_cache(maxsize=256)
def _count_leaf_rows(source: _PlanLeaf) -> int:
    row_count = source.plan.stats().rowCount()
    if row_count.isDefined():
        return int(row_count.get())
    dataset_class = getattr(source.spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return dataset_class.ofRows(source.spark._jsparkSession, source.plan).count()
