"""Test that large-table plans limit payment scans and never recompute a join."""

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from feeline.operators import skew
from feeline.plans import finance, streams
from feeline.plans.inputs import read_book
from feeline.sources.inputs import read_inputs
from feeline.sources.schemas import CUSTOM_PRICING, DEFAULT_PRICING, FX_RATES, PAYMENTS
from feeline.streaming.rating import LiveRuleRating
from tests.compare import assert_matches_sql
from tests.hostile import generate_adversarial_tables
from tests.statements import SQL_BY_JOB
from tests.tables import write_inputs


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    """Write synthetic tables with null keys, duplicate IDs and some exact duplicate payments."""
    tables = generate_adversarial_tables(seed=3)
    tables["payments"] += tables["payments"][::5]
    return write_inputs(tmp_path_factory.mktemp("resent"), **tables)


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented copy of ``df`` and an accumulator counting the rows read.

    Like a micro-batch, the copy is fully recomputed on each use.
    """
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    return df.rdd.map(count_row).toDF(df.schema), rows_read


def test_live_rating_scans_batch_twice(spark, input_dir, as_if_large, tmp_path):
    inputs = read_inputs(spark, input_dir, PAYMENTS, CUSTOM_PRICING, DEFAULT_PRICING)
    job = LiveRuleRating(*inputs, str(tmp_path))
    batch_df, rows_read = track_rows_read(job.stream)
    job.process(batch_df, "batch-0")
    assert rows_read.value == 2 * job.stream.count()
    fees_df = job.result().drop(
        "customer_id", "payment_method_id", "payment_date", "received_at"
    )
    assert_matches_sql(fees_df, SQL_BY_JOB[streams.rate_stream_live_rules], input_dir)


def test_month_end_close_scans_payments_once_each_to_count_probe_and_rate(
    spark, input_dir, as_if_large, monkeypatch
):
    book, payments_df, fx_rates_df = read_book(spark, input_dir, PAYMENTS, FX_RATES)
    tracked_df, rows_read = track_rows_read(payments_df)
    monkeypatch.setattr(
        finance, "read_book", lambda *_: (book, tracked_df, fx_rates_df)
    )
    result_df = finance.month_end_close(spark, input_dir)
    assert_matches_sql(result_df, SQL_BY_JOB[finance.month_end_close], input_dir)
    assert rows_read.value == 3 * payments_df.count()


def test_daily_revenue_detects_hot_keys_without_running_joins(
    spark, input_dir, as_if_large, monkeypatch
):
    probed_plans = []

    def spy_hot_key_filter(df, keys):
        probed_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return skew.hot_key_filter(df, keys)

    monkeypatch.setattr(
        "feeline.operators.intervals.hot_key_filter", spy_hot_key_filter
    )
    job = streams.stream_daily_revenue
    assert_matches_sql(job(spark, input_dir), SQL_BY_JOB[job], input_dir)
    assert probed_plans
    assert not any("Join" in plan for plan in probed_plans)


def test_shared_sample_is_small_and_preserves_hot_keys(spark):
    df = spark.range(3_000_000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS key")
    original_conf = spark.conf.getAll
    with skew.shared_traffic(df, ["id", "key"]) as sample_df:
        assert sample_df.count() < 1000
        assert skew.hot_key_filter(sample_df, ["id"]) is None
        hot_key_predicate = skew.hot_key_filter(sample_df, ["key"])
        assert spark.conf.getAll == original_conf
    assert hot_key_predicate == skew.hot_key_filter(df, ["key"])
    assert df.filter(hot_key_predicate).count() == 1_000_000
