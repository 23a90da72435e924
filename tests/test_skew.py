"""Test that hot keys are detected and spread across tasks without changing the results."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from feeline.operators import skew
from feeline.operators.intervals import COARSE_BINS, join_point_in_range
from feeline.operators.sizes import is_broadcastable
from feeline.sources.inputs import read_input
from feeline.sources.schemas import PAYMENTS
from tests.compare import assert_same_table

ROW_COUNT = 30_000


@pytest.fixture
def rows(spark, set_option):
    """Build skewed rows: a third share one key and day, and a third have a null key."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option(skew.HOT_KEY_ROWS_SETTING, "1000")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(ROW_COUNT, numPartitions=12).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "date_add(DATE'2024-01-01', IF(id % 3 = 0, 0, int(nullif(id % 7, 6)))) AS day",
        "IF(id % 2 = 0, 0, id % 901) AS moment",
        "nullif(id % 11, 10) AS amount",
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_balanced_and_equal(actual_df, expected_df):
    with_task_ids = actual_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_table(with_task_ids.drop_columns("task"), expected_df.toArrow())
    pandas_df = with_task_ids.to_pandas()
    for group in (pandas_df[pandas_df.key == "hot"], pandas_df[pandas_df.key.isna()]):
        assert group.task.value_counts(normalize=True).max() < 0.7


def test_hot_key_filter_matches_only_keys_above_threshold(rows):
    hot_df = rows.where(skew.hot_key_filter(rows, ["key"]))
    assert {row.key for row in hot_df.select("key").distinct().collect()} == {
        "hot",
        None,
    }
    assert skew.hot_key_filter(rows, ["id"]) is None


def test_group_totals(rows):
    assert_balanced_and_equal(
        skew.with_group_totals(rows, "key", {"total": "sum(amount)"}),
        rows.selectExpr(
            "*", "IF(key IS NULL, NULL, sum(amount) OVER (PARTITION BY key)) AS total"
        ),
    )


def test_previous_row(rows):
    lagged_df = skew.with_previous_row(rows, ["key"], "day", "id", ["id"])
    window_spec = "PARTITION BY key ORDER BY day NULLS LAST, id"
    assert_balanced_and_equal(
        lagged_df.withColumn("previous", col("previous.id")),
        rows.selectExpr("*", f"lag(id) OVER ({window_spec}) AS previous"),
    )


def test_exclusive_running_total(rows):
    sort_key = "coalesce(unix_date(day), 99999) * 1000 + moment"
    window_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_spec = f"PARTITION BY key ORDER BY {sort_key} {window_frame}"
    assert_balanced_and_equal(
        skew.with_exclusive_running_total(rows, ["key"], "day", "moment", "amount"),
        rows.selectExpr(
            "*", f"coalesce(sum(amount) OVER ({window_spec}), 0) AS total_before"
        ),
    )


def test_range_join_splits_hot_key_by_day(spark, rows, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    points = rows.selectExpr("key", "date_add(DATE'2024-01-01', int(id % 20)) AS day")
    ranges = spark.sql("""
        SELECT 'hot' AS key, DATE'2020-01-01' AS valid_from, DATE'9999-12-31' AS valid_to
    """)
    joined = join_point_in_range(points, "day", ranges, ["key"], COARSE_BINS, "rule_")
    assert joined.count() == ROW_COUNT / 3
    assert max_partition_fraction(joined) < 0.7


def test_salted_sort_splits_equal_keys_across_partitions(rows):
    sorted_df = skew.sort_with_salt(rows.where("key = 'hot'"), "key")
    assert max_partition_fraction(sorted_df) < 0.7


def test_broadcast_depends_on_source_file_size(spark, data_dir, set_option):
    payments = read_input(spark, str(data_dir / "sf0.01"), PAYMENTS)
    size_bytes = (data_dir / "sf0.01" / "payments.parquet").stat().st_size
    set_option("spark.sql.autoBroadcastJoinThreshold", str(size_bytes))
    assert is_broadcastable(payments)
    assert not is_broadcastable(payments, growth=2)
    assert not is_broadcastable(payments.union(payments).select("payment_id"))


def test_lookup_join_splits_hot_key_across_partitions(spark, rows):
    lookup = spark.range(400).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id * 2 AS value"
    )
    assert_balanced_and_equal(
        skew.join_lookup(rows, lookup, "key", spread_by="id"),
        rows.join(lookup, "key", "left").select(*rows.columns, "value"),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salts_hot_key_with_too_many_matches_to_broadcast(
    spark, rows, monkeypatch, how
):
    monkeypatch.setattr(skew, "_MAX_SENT_ROWS", 1)
    right = spark.range(400).selectExpr(
        "IF(id < 4, 'hot', string(id)) AS key", "id % 9 AS low"
    )
    is_hot = skew.hot_key_filter(rows, ["key"])
    joined = skew.join_salted(
        rows, right, ["key"], "to_", is_hot, ["amount > to_low"], how, "id"
    )
    join_condition = expr("key = to_key AND amount > to_low")
    expected_df = rows.join(right.toDF("to_key", "to_low"), join_condition, how)
    actual = joined.withColumn("task", spark_partition_id()).toArrow()
    assert_same_table(actual.drop_columns("task"), expected_df.toArrow())
    assert (
        actual.to_pandas().query("key == 'hot'").task.value_counts(normalize=True).max()
        < 0.7
    )


def test_splits_highly_compressed_hot_key_with_default_settings(spark, tmp_path):
    path = str(tmp_path / "flood")
    n_rows = 2 * skew.MIN_HOT_KEY_ROWS
    spark.range(n_rows, numPartitions=4).selectExpr(
        "repeat('x', 9) AS key"
    ).write.parquet(path)
    skewed_df = spark.read.parquet(path)
    counts_df = skew.with_group_totals(skewed_df, "key", {"n": "count(*)"})
    assert max_partition_fraction(counts_df.where(f"n = {n_rows}")) < 0.7
    assert not is_broadcastable(skewed_df, growth=6)


def test_hot_key_threshold_scales_with_rows_per_shuffle_partition(spark, set_option):
    df = spark.range(ROW_COUNT).selectExpr("IF(id % 2 = 0, id % 40, -id) AS key")
    assert skew.hot_key_filter(df, ["key"], min_rows=10) is None
    set_option("spark.sql.shuffle.partitions", "50")
    assert (
        df.where(skew.hot_key_filter(df, ["key"], min_rows=10)).count() == ROW_COUNT / 2
    )
