"""Tests for the command-line interface."""

import re
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feeline import Table, cli
from tests.tables import rule, write_inputs


@pytest.fixture
def input_dir(tmp_path):
    versions = [
        rule(n, "A", date(2024, n, 1), None, f"0.{n}", "0.01") for n in (1, 2, 3)
    ]
    return write_inputs(tmp_path / "in", custom_pricing=versions)


def test_job_writes_and_prints_output_table(spark, input_dir, tmp_path, capsys):
    options = ["--output-dir", str(tmp_path), "--as-of", "2024-02-10"]
    cli.main(["active_pricing_snapshot", input_dir, *options])
    assert "0.2000" in capsys.readouterr().out
    assert (
        Table(spark, str(tmp_path / "active_pricing_snapshot"))
        .read()
        .first()
        .pricing_id
        == 2
    )


def test_exports_result_as_plain_parquet(spark, input_dir, tmp_path):
    cli.main(
        [
            "qc_rate_bounds",
            input_dir,
            "--highest",
            "0.15",
            "--export",
            f"{tmp_path}/found",
        ]
    )
    assert pq.read_table(tmp_path / "found").num_rows == 2


def test_schema_mismatch_reports_one_line_error(spark, tmp_path, capsys):
    pq.write_table(pa.table({"customer_id": [1]}), tmp_path / "custom_pricing.parquet")
    with pytest.raises(SystemExit, match="1"):
        cli.main(["qc_null_rates", str(tmp_path)])
    assert "customer_id should be string but is bigint" in capsys.readouterr().err


@pytest.mark.parametrize("document", ["README.md", "docs/jobs.md"])
def test_every_job_is_documented(document):
    text = (Path(__file__).parents[1] / document).read_text()
    assert set(cli.JOBS) <= set(re.findall(r"\w+", text))


def test_fixed_rate_accepts_separate_upper_bound(spark, input_dir, tmp_path):
    bounds = ["--highest", "0.05", "--highest-fixed", "0.25"]
    cli.main(["qc_rate_bounds", input_dir, *bounds, "--export", f"{tmp_path}/found"])
    assert pq.read_table(tmp_path / "found").num_rows == 1


def test_parses_scenarios_as_rate_shift_pairs(spark, hostile_dir, tmp_path):
    options = ["--scenarios=-1:0,0:2", "--export", f"{tmp_path}/out"]
    cli.main(["margin_scenarios", hostile_dir, *options])
    rows = pq.read_table(tmp_path / "out").to_pylist()
    assert {(row["custom_shift"], row["default_shift"]) for row in rows} == {
        (-1, 0),
        (0, 2),
    }


def test_folders_command_lists_current_parquet_directories(
    spark, input_dir, tmp_path, capsys
):
    for _ in range(2):
        cli.main(["normalize_timeline", input_dir, "--output-dir", str(tmp_path)])
    capsys.readouterr()
    cli.main(["folders", f"{tmp_path}/normalize_timeline"])
    assert spark.read.parquet(*capsys.readouterr().out.split()).count() == 3
