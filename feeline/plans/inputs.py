"""Readers for input combinations shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from feeline.operators.changes import dated_changes
from feeline.operators.price_book import PriceBook
from feeline.operators.rating import rate_rows
from feeline.operators.terms import with_cost
from feeline.sources.inputs import read_inputs
from feeline.sources.schemas import (
    CUSTOM_PRICING,
    DEFAULT_PRICING,
    METHOD_COSTS,
    PAYMENTS,
    InputTable,
)


def read_book(
    spark: SparkSession, input_dir: str, *extra_tables: InputTable
) -> tuple[PriceBook, *tuple[DataFrame, ...]]:
    """Return the price book of custom and default rules, followed by one DataFrame per extra table."""
    custom_rules, default_rules, *extra_dfs = read_inputs(
        spark, input_dir, CUSTOM_PRICING, DEFAULT_PRICING, *extra_tables
    )
    return PriceBook.standard(custom_rules, default_rules), *extra_dfs


def read_rated_payments(
    spark: SparkSession, input_dir: str, *extra_tables: InputTable
) -> list[DataFrame]:
    """Return the payments, each rated independently, followed by one DataFrame per extra table."""
    book, payments, *extra_dfs = read_book(spark, input_dir, PAYMENTS, *extra_tables)
    return [rate_rows(payments, book), *extra_dfs]


def read_costed_payments(
    spark: SparkSession, input_dir: str, *extra_tables: InputTable
) -> list[DataFrame]:
    """Like ``read_rated_payments``, but also add each payment's processing ``cost``."""
    book, payments, costs, *extra_dfs = read_book(
        spark, input_dir, PAYMENTS, METHOD_COSTS, *extra_tables
    )
    return [with_cost(rate_rows(payments, book), costs, payments), *extra_dfs]


def read_changes(
    spark: SparkSession, input_dir: str, *extra_tables: InputTable
) -> list[DataFrame]:
    """Return the dated custom pricing changes, followed by one DataFrame per extra table."""
    custom_rules, *extra_dfs = read_inputs(
        spark, input_dir, CUSTOM_PRICING, *extra_tables
    )
    return [dated_changes(custom_rules), *extra_dfs]
