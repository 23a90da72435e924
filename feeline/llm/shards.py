"""Deterministic range partitioning by id into shards of roughly equal byte size."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from feeline.frames import extend, project
from feeline.functions.search import bucket_index
from feeline.sources.scratch import stage_to_parquet

DEFAULT_SHARD_BYTES = 16 << 20
# Approximate cap on the shard count. Beyond it shards get larger instead, which bounds the size of
# the key sample and the manifests.
MAX_SHARDS = 32_768

_QUANTILES_PER_SHARD = 32


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns ids from ``bounds[i - 1]`` up to ``bounds[i]`` to shard ``i``. Nulls sort first."""

    bounds: tuple[int, ...]

    @classmethod
    def plan(cls, df: DataFrame, key: str, size_expr: str, shard_bytes: int) -> Self:
        """Compute range bounds on the integer ``key``. ``size_expr`` is each row's size in bytes.

        Keys are sampled by hash with probability proportional to row size, and bounds are taken
        at regular intervals from the sorted sample. Unlike the sampling in ``repartitionByRange``,
        the result depends only on the data.
        """
        weights = stage_to_parquet(project(df, key=key, weight=size_expr))
        total_bytes = weights.selectExpr("coalesce(sum(weight), 0)").first()[0]
        interval = max(
            1, max(shard_bytes, total_bytes // MAX_SHARDS) // _QUANTILES_PER_SHARD
        )
        sample = weights.filter(
            f"key IS NOT NULL AND pmod(xxhash64(key), {interval}) < weight"
        )
        sorted_keys = sorted(
            sample.select("key").distinct().toArrow()["key"].to_pylist()
        )
        return cls(tuple(sorted_keys[_QUANTILES_PER_SHARD::_QUANTILES_PER_SHARD]))

    def sort(self, df: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
        """Add ``shard``, use it as the partition id, and sort each partition by ``key``."""
        with_shard = extend(df, shard=bucket_index(key, self.bounds))
        partitioned = with_shard.repartitionById(len(self.bounds) + 1, "shard")
        return partitioned.sortWithinPartitions(key, *tiebreakers)
