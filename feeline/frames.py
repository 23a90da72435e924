"""Helpers for common DataFrame operations, taking SQL expressions as strings."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Window frames.
ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def struct_of(*fields: str) -> str:
    return f"struct({', '.join(fields)})"


def all_not_null(*columns: str) -> str:
    """Build a not-null predicate on all ``columns``. Unlike ``dropna``, it supports pushdown."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def project(rows: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` expressions, then the ``computed`` ones aliased by keyword."""
    return rows.selectExpr(
        *kept, *(f"{expr} AS {name}" for name, expr in computed.items())
    )


def extend(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Append columns, dropping any existing columns with the same names."""
    return project(rows, *columns_except(rows, computed), **computed)


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns not in ``names``, quoted so that any name is a valid expression."""
    excluded = set(names)
    return [
        f"`{name.replace('`', '``')}`" for name in rows.columns if name not in excluded
    ]


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the ``keys`` expressions and compute the named aggregates."""
    agg_columns = (F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    return rows.groupBy(*map(F.expr, keys)).agg(*agg_columns)


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row for each key, ranked by ``order_by`` descending with nulls last.

    Each task reduces its own rows before the shuffle, so a skewed key costs no more than others.
    """
    descending = ", ".join(f"{name} DESC NULLS LAST" for name in order_by)
    ranked = rows.selectExpr("*", f"row_number() {over(keys, descending)} AS _rank")
    return ranked.filter("_rank = 1").drop("_rank")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognise and prune."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def with_session_conf(rows: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Bind ``rows`` to a session copy, so ``settings`` do not affect other threads' queries."""
    session = rows.sparkSession.newSession()
    for name, value in (
        rows.sparkSession.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return empty_frame(session, rows.schema).union(rows)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return _filter_by_keys(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``: the complement of ``semi_join``."""
    return _filter_by_keys(rows, keys, "left_anti")


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_keys = project(
        keys, **{f"_wanted_{name}": name for name in keys.columns}
    ).distinct()
    join_condition = " AND ".join(f"{name} <=> _wanted_{name}" for name in keys.columns)
    return rows.join(join_keys, F.expr(join_condition), how)
