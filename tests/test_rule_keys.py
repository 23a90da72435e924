"""Test surrogate keys for rule tables without IDs.

Keys must break ties by end date and rates, and stay unique across duplicate rows.
"""

from pathlib import Path

import pyarrow.parquet as pq

from feeline.plans import price_tables, price_tables_sql, quality, rating
from tests.compare import assert_matches_sql, assert_same_table
from tests.hostile import generate_adversarial_tables
from tests.tables import payment, rule, write_inputs


def remove_rule_ids(input_dir):
    for path in Path(input_dir).glob("*_pricing.parquet/*.parquet"):
        pq.write_table(pq.read_table(path).drop_columns("pricing_id"), path)
    return input_dir


def test_rule_keys_are_unique_monotonic_and_independent_of_row_order(
    spark, hostile_dir, tmp_path, as_if_large
):
    keyed_df = price_tables.assign_rule_keys(spark, hostile_dir)
    assert_matches_sql(
        keyed_df.drop("rule_key"), price_tables_sql.NUMBERED_VERSIONS, hostile_dir
    )
    keyed_table = keyed_df.toArrow()
    keyed_pdf = keyed_table.to_pandas().sort_values("version_no")
    assert not keyed_pdf.duplicated(["src", "rule_key"]).any()
    timelines = keyed_pdf.groupby(
        ["src", "customer_id", "payment_method_id"], dropna=False
    )
    assert timelines.rule_key.is_monotonic_increasing.all()

    reversed_tables = {
        name: rows[::-1] for name, rows in generate_adversarial_tables(seed=1).items()
    }
    rekeyed_df = price_tables.assign_rule_keys(
        spark, remove_rule_ids(write_inputs(tmp_path, **reversed_tables))
    )
    assert_same_table(rekeyed_df.toArrow(), keyed_table)


def test_surrogate_keys_break_ties_and_distinguish_duplicates(spark, tmp_path):
    tied_rules = [
        rule(None, "A", "2024-01-01", "2024-06-01", "9", "0"),
        *[rule(None, "A", "2024-01-01", None, "2", "0.01")] * 2,
        rule(None, "A", "2024-01-01", None, "2", None),
        rule(None, "A", "2024-01-01", None, "1", "0.5"),
    ]
    tables = {
        "custom_pricing": tied_rules,
        "payments": [payment("p", "A", "2024-02-01")],
    }
    input_dir = remove_rule_ids(write_inputs(tmp_path, **tables))
    assert rating.rate_payments(spark, input_dir).first().total_fee == 3
    assert quality.qc_strict_overlaps(spark, input_dir).count() == 5 * 4 / 2
    usage = quality.rule_usage(spark, input_dir).orderBy("pricing_id").collect()
    assert [row.won_fee for row in usage] == [0, 0, 0, 0, 3]
