"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest

from feeline.operators.columns import METHOD_KEYS, CUSTOMER_METHOD_KEYS
from feeline.operators.payment_checks import rate_with_match_counts
from feeline.operators.rating import RATED_PAYMENT_COLUMNS, rate_rows
from feeline.operators.skew import HOT_KEY_ROWS_SETTING
from feeline.operators.terms import with_partner
from feeline.plans import changes, finance, price_tables, quality, rating
from feeline.plans.inputs import read_book
from feeline.sources.inputs import read_input
from feeline.sources.schemas import PAYMENTS
from tests.compare import assert_matches_sql, assert_same_table
from tests.statements import SQL_BY_JOB


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def find_table_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


@pytest.fixture
def input_dir(data_dir, set_option):
    set_option("spark.sql.maxMetadataStringLength", "1000")
    return str(data_dir / "sf0.01")


@pytest.fixture
def no_broadcasts(set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize(
    "job",
    [
        rating.rate_with_all_terms,
        quality.qc_custom_overlaps,
        quality.qc_strict_overlaps,
        quality.qc_strict_gaps,
        quality.rule_usage,
        changes.change_impact,
        price_tables.effective_price_calendar,
        finance.revenue_neutral_rate,
        finance.customer_cohorts,
    ],
)
def test_large_inputs_use_only_key_partitioned_jvm_operators(
    spark, input_dir, no_broadcasts, capsys, job
):
    plan = get_query_plan(job(spark, input_dir), capsys)
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Pandas|SinglePartition", plan
    )


def test_rating_scans_payments_once_and_prunes_columns(spark, input_dir, capsys):
    plan = get_query_plan(rating.explain_payment_fees(spark, input_dir), capsys)
    [payments_scan], [custom_scan] = find_table_scans(
        plan, "payments"
    ), find_table_scans(plan, "custom_pricing")
    assert "received_at" not in payments_scan
    assert "note" not in custom_scan
    assert "min_fee" not in custom_scan
    assert plan.count("BroadcastHashJoin") == 2


def test_large_rule_table_join_shuffles_payments_once(
    spark, input_dir, set_option, capsys
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "30000")
    plan = get_query_plan(rating.explain_payment_fees(spark, input_dir), capsys)
    assert plan.count("BroadcastHashJoin") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id.*_slot", plan)) == 1


def test_fees_and_match_counts_share_one_payments_scan(
    spark, input_dir, set_option, capsys
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "60000")
    [book] = read_book(spark, input_dir)
    rated_df = rate_with_match_counts(read_input(spark, input_dir, PAYMENTS), book)
    plan = get_query_plan(rated_df, capsys)
    assert len(find_table_scans(plan, "payments")) == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\((customer|payment).*_slot", plan))
        == 1
    )
    assert plan.count("Exchange hashpartitioning(payment_id") == 1
    assert_matches_sql(
        rated_df.select(*RATED_PAYMENT_COLUMNS),
        SQL_BY_JOB[rating.rate_payments],
        input_dir,
    )


@pytest.mark.parametrize("staged", [False, True])
def test_small_batch_prefilters_large_rule_table_with_semi_join(
    spark, data_dir, set_option, capsys, staged
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "200k")
    [book] = read_book(spark, str(data_dir / "sf0.1"))
    batch_df = read_input(spark, str(data_dir / "sf0.001"), PAYMENTS)
    rated_df = rate_rows(
        batch_df, (book.staged() if staged else book).narrowed_to(batch_df)
    )
    assert re.search("BroadcastHashJoin .* LeftSemi", get_query_plan(rated_df, capsys))
    assert not rated_df.where("priority_name = 'custom_pricing'").isEmpty()
    assert_same_table(rated_df.toArrow(), rate_rows(batch_df, book).toArrow())


def test_hot_key_duplicates_retain_input_parallelism(spark, input_dir, set_option):
    [book] = read_book(spark, input_dir)
    sample_rule = book.sources[0].rules.where("ends_at > starts_at").dropna().first()
    payments_df = spark.range(48_000, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, '{sample_rule.customer_id}', string(id)) AS customer_id",
        f"'{sample_rule.payment_method_id}' AS payment_method_id",
        f"DATE'{sample_rule.starts_at}' AS payment_date",
        "CAST(10 AS DECIMAL(18,2)) AS total_volume",
    )
    expected = rate_rows(payments_df, book).toArrow()
    set_option("spark.sql.autoBroadcastJoinThreshold", "30000")
    set_option(HOT_KEY_ROWS_SETTING, "1000")
    set_option("spark.sql.shuffle.partitions", "101")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual = (
        rate_rows(payments_df, book)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    assert_same_table(actual.drop_columns("task"), expected)
    duplicates_pdf = actual.to_pandas().query("priority_name == 'custom_pricing'")
    assert duplicates_pdf.task.value_counts().tolist() == [2000] * 8


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (rating.rate_tiered, "payments"),
        (rating.rate_with_all_terms, "payments"),
        (quality.rule_usage, "payments"),
        (changes.change_alerts, "custom_pricing"),
        (changes.robust_change_outliers, "custom_pricing"),
    ],
)
def test_skew_handling_avoids_rescans_and_sort_merge_join_on_method(
    spark, input_dir, set_option, capsys, job, table
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "30000")
    set_option(HOT_KEY_ROWS_SETTING, "12")
    result_df = job(spark, input_dir)
    plan = get_query_plan(result_df, capsys)
    assert_matches_sql(result_df, SQL_BY_JOB[job], input_dir)
    assert len(find_table_scans(plan, table)) <= 1
    assert not re.search(r"SortMergeJoin \[(payment_method_id|bar)#\d+\]", plan)


def test_partner_lookup_distributes_hot_key_across_partitions(
    spark, no_broadcasts, set_option
):
    set_option(HOT_KEY_ROWS_SETTING, "1000")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    customer_expr = "string(IF(id % 3 = 0, 0, id)) AS customer_id"
    payments_df = spark.range(30_000).selectExpr(
        "string(id) AS payment_id", customer_expr
    )
    contracts_df = spark.range(100).selectExpr(
        "string(id) AS customer_id", "'P' || id AS partner_id"
    )
    joined_df = with_partner(payments_df, contracts_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_sizes = (
        joined_df.toPandas().query("partner_id == 'P0'").task.value_counts()
    )
    assert partition_sizes.sum() == 10_000
    assert partition_sizes.max() < 4000


@pytest.mark.parametrize(
    "job", [rating.select_active_pricing, changes.top_customers_by_changes]
)
def test_window_group_limit_is_applied_before_shuffle(spark, input_dir, capsys, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_query_plan(job(spark, input_dir), capsys)
    )


def test_date_filters_are_pushed_down_to_scan(spark, input_dir, capsys):
    events_df = changes.pricing_changes_as_of(spark, input_dir)
    [custom_scan] = find_table_scans(
        get_query_plan(events_df, capsys), "custom_pricing"
    )
    assert "LessThanOrEqual(starts_at,2023-12-31)" in custom_scan
    [payments_scan] = find_table_scans(
        get_query_plan(finance.revenue_bridge(spark, input_dir), capsys), "payments"
    )
    assert "GreaterThanOrEqual(payment_date,2023-01-01)" in payments_scan


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (rating.rate_payments, ["payment_id"]),
        (changes.detect_pricing_changes, [*CUSTOMER_METHOD_KEYS, "pricing_updated_at"]),
        (changes.pricing_changes_as_of, [*CUSTOMER_METHOD_KEYS, "pricing_updated_at"]),
        (quality.qc_custom_overlaps, [*CUSTOMER_METHOD_KEYS, "a_starts_at"]),
        (quality.qc_default_overlaps, [*METHOD_KEYS, "a_starts_at"]),
        (quality.qc_custom_duplicate_starts, [*CUSTOMER_METHOD_KEYS, "starts_at"]),
        (quality.qc_default_duplicate_starts, [*METHOD_KEYS, "starts_at"]),
        (quality.qc_custom_gaps, [*CUSTOMER_METHOD_KEYS, "starts_at"]),
        (quality.qc_default_gaps, [*METHOD_KEYS, "starts_at"]),
        (quality.qc_noop_changes, [*CUSTOMER_METHOD_KEYS, "starts_at"]),
        (quality.qc_multiple_matches, ["-total_matches"]),
    ],
)
def test_reports_are_sorted(spark, input_dir, set_option, job, order):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = job(spark, input_dir).selectExpr(*order).collect()
    assert rows == sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
