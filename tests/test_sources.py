"""Test input reading, schema validation and table storage guarantees."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feeline import SchemaError, Table
from feeline.plans import changes, rating, runs
from feeline.sources.inputs import read_input
from feeline.sources.merge import replace_keys
from feeline.sources.schemas import CUSTOM_PRICING, DEFAULT_PRICING, PAYMENTS
from feeline.sources.scratch import get_shared_folder, stage_to_parquet
from feeline.sources.tables import Partitioning
from tests.faults import stopping_after
from tests.tables import payment, rule, write_inputs

TENS_PARTITIONING = Partitioning("tens", "nullif(id div 10, 2)")


@pytest.fixture
def input_dir(tmp_path):
    return write_inputs(
        tmp_path / "in",
        payments=[payment("p", "A", "2024-03-01")],
        custom_pricing=[
            rule(1, "A", "2024-01-01", None, "1", "0"),
            rule(2, "A", "2024-02-01", None, "2", "0"),
        ],
    )


@pytest.fixture
def table(spark, tmp_path):
    numbers_table = Table(spark, str(tmp_path / "numbers"), TENS_PARTITIONING)
    numbers_table.replace(spark.range(30))
    return numbers_table


def rewrite_input_table(input_dir, table_name, transform):
    [path] = Path(input_dir, f"{table_name}.parquet").iterdir()
    pq.write_table(transform(pq.read_table(path)), path)


def ids(spark, table):
    return sorted(row.id for row in Table(spark, table.path).read().collect())


@pytest.mark.parametrize("job", [runs.load_typed_tables, runs.full_pricing_run])
@pytest.mark.parametrize(
    ("change", "message"),
    [
        (
            lambda tbl: tbl.drop_columns("ends_at"),
            "ends_at should be date but is missing",
        ),
        (
            lambda tbl: tbl.drop_columns("fixed_rate").append_column(
                "fixed_rate", [[0.5, 0.5]]
            ),
            r"fixed_rate should be decimal\(10,4\) but is double",
        ),
    ],
)
def test_invalid_schema_prevents_all_writes(
    spark, input_dir, tmp_path, job, change, message
):
    rewrite_input_table(input_dir, "custom_pricing", change)
    with pytest.raises(SchemaError, match=message):
        job(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_load_preserves_extra_columns_and_is_idempotent(spark, input_dir, tmp_path):
    rewrite_input_table(
        input_dir, "payments", lambda tbl: tbl.append_column("sales.channel", [["web"]])
    )
    for _ in range(2):
        runs.load_typed_tables(spark, input_dir, str(tmp_path / "out"))
    [stored_row] = Table(spark, str(tmp_path / "out" / "payments")).read().collect()
    assert stored_row["sales.channel"] == "web"
    assert rating.rate_payments(spark, input_dir).first().total_fee == 2


def test_extra_columns_do_not_conflict_with_computed_columns(spark, input_dir):
    for name in ("partner_id", "tier", "fx_rate", "fixed_rate", "total_fee"):
        rewrite_input_table(
            input_dir,
            "payments",
            lambda tbl, name=name: tbl.append_column(name, [["x"]]),
        )
    assert rating.rate_with_all_terms(spark, input_dir).first().total_fee == 2


def test_main_jobs_run_with_only_required_columns(spark, input_dir):
    for schema in (PAYMENTS, CUSTOM_PRICING, DEFAULT_PRICING):
        rewrite_input_table(
            input_dir,
            schema.name,
            lambda tbl, columns=schema.required: tbl.select([*columns]),
        )
    outputs = {
        row.output_name: row
        for row in runs.full_pricing_run(spark, input_dir).collect()
    }
    assert outputs["rate_payments"].total_fee == Decimal(2)
    assert changes.detect_pricing_changes(spark, input_dir).first().old_fixed_rate == 1


def test_naive_timestamps_are_read_as_utc(spark, input_dir):
    naive = pa.array([datetime(1970, 1, 1, 1)], pa.timestamp("us"))
    col_index = list(PAYMENTS.columns).index("paid_at")
    rewrite_input_table(
        input_dir, "payments", lambda tbl: tbl.set_column(col_index, "paid_at", naive)
    )
    payments = read_input(spark, input_dir, PAYMENTS)
    assert payments.selectExpr("unix_seconds(paid_at)").first()[0] == 3600


@pytest.mark.parametrize("zone", [None, "UTC"])
def test_rating_accepts_timestamp_payment_date(spark, input_dir, zone):
    timestamps = pa.array([datetime(2024, 1, 31, 23)], pa.timestamp("us", zone))
    rewrite_input_table(
        input_dir, "payments", lambda tbl: tbl.drop_columns(["payment_date", "paid_at"])
    )
    rewrite_input_table(
        input_dir, "payments", lambda tbl: tbl.append_column("payment_date", timestamps)
    )
    assert rating.rate_payments(spark, input_dir).first().total_fee == 1
    assert (
        rating.rate_timestamped_payments(spark, input_dir, "Asia/Tokyo")
        .first()
        .total_fee
        == 2
    )
    with pytest.raises(SchemaError, match="payment_date should be date"):
        runs.load_typed_tables(spark, input_dir)


def test_interrupted_write_leaves_table_unchanged(spark, table):
    with stopping_after(commits=0):
        table.replace(spark.range(5))
    assert ids(spark, table) == list(range(30))

    # Until a later commit, the orphaned folder is indistinguishable from a write in progress.
    assert table.unused_folders() == []
    table.append(spark.range(1))
    assert len(table.unused_folders()) == 1


def test_rewrite_affects_only_specified_partitions(spark, table):
    folders_before = table.folders(["1"])
    table.rewrite(["0", "none"], spark.range(3))
    assert ids(spark, table) == [0, 1, 2, *range(10, 20)]
    assert table.partitions == {"0", "1"}
    assert table.folders(["1"]) == folders_before
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "tens=0",
        "tens=none",
    ]


def test_reopened_table_retains_partitioning(spark, table):
    reopened = Table(spark, table.path)
    reopened.append(spark.range(40, 42))
    assert reopened.partitions == {"0", "1", "none", "4"}


def test_replace_with_no_rows_empties_table(spark, table):
    table.replace(spark.range(0))
    assert ids(spark, table) == []


def test_tagged_append_is_idempotent_after_compaction(spark, table):
    table.append(spark.range(2), tag="batch-1")
    assert len(table.folders()) == 4
    table.compact()
    assert len(table.folders()) == 3
    Table(spark, table.path).append(spark.range(2), tag="batch-1")
    assert ids(spark, table) == sorted([0, 1, *range(30)])


def test_compaction_skips_already_compacted_folders(spark, table):
    table.append(spark.range(2))
    table.compact()
    compacted_folders = table.folders(["0"])
    for _ in range(2):
        table.append(spark.range(2))
        table.compact()
    assert len(table.folders(["0"])) == 2
    assert set(compacted_folders) < set(table.folders(["0"]))
    assert ids(spark, table) == sorted([0, 1] * 3 + list(range(30)))


def test_concurrent_writer_cannot_overwrite_commit(spark, table):
    concurrent_writer = Table(spark, table.path)
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(spark.range(2))
    assert ids(spark, table) == [0]


def test_replace_keys_rewrites_only_partitions_with_removed_rows(spark, table):
    folders_before = table.folders(["1", "none"])
    replace_keys(table, keys=spark.range(8, 13), rows=spark.range(9, 13))
    assert ids(spark, table) == [number for number in range(30) if number != 8]
    assert table.folders(["1", "none"]) == folders_before


def test_intermediate_results_are_staged_in_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in stage_to_parquet(spark.range(3)).inputFiles())


def test_cluster_never_falls_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
