"""A load of one row reads and rewrites only the partitions that it concerns."""

import json
from collections import defaultdict
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from feeline import Table
from feeline.plans import corrections, streams
from tests.compare import assert_matches_sql
from tests.statements import SQL_BY_JOB
from tests.tables import add_input_file, payment, rule, write_inputs

MONTHS = range(1, 9)


def message(message_id, month, volume, received_month):
    fields = {
        "payment_id": f"p{month}",
        "payment_date": "2024-01-01",
        "total_volume": volume,
    }
    received_at = f"2024-0{received_month}-15T00:00"
    return {
        "message_id": message_id,
        "payload": json.dumps(fields),
        "received_at": received_at,
    }


HISTORY = {
    "payments": [
        payment(f"p{m}", f"c{m}", f"2024-0{m}-15", received_at=f"2024-0{m}-15T00:00")
        for m in MONTHS
    ],
    "custom_pricing": [
        rule(m, f"c{m}", date(2024, m, 1), date(2024, m + 1, 1), "1", "0")
        for m in MONTHS
    ],
    "payment_feed": [message(month, month, "1", month) for month in MONTHS],
}
LATE_RULE = rule(99, "c8", "2024-08-02", None, "2", "0", recorded_at="2024-08-13T00:00")
EDIT = HISTORY["custom_pricing"][2] | {"edit_id": 1, "op": "upsert", "fixed_rate": "2"}
AMENDMENT = payment("p3", "c3", "2024-03-15", "5", received_at="2024-09-15T00:00")
INCREMENTAL_LOADS = {
    corrections.upsert_payments: ("payments", AMENDMENT),
    corrections.apply_pricing_edits: ("pricing_edits", EDIT),
    corrections.rate_incremental: ("pricing_edits", EDIT),
    streams.stream_active_pricing: ("pricing_edits", EDIT),
    streams.stream_pricing_changes: ("custom_pricing", LATE_RULE),
    streams.rate_stream_live_rules: ("custom_pricing", LATE_RULE),
    streams.rate_feed_upserts: ("payment_feed", message(99, 3, "2", 9)),
    streams.stream_unbilled_payments: (
        "billed_fees",
        {"line_id": 1, "payment_id": "p3", "billed_at": "2024-03-16T00:00"},
    ),
}


@pytest.mark.parametrize("job", INCREMENTAL_LOADS, ids=lambda job: job.__name__)
def test_one_row_touches_only_its_own_partitions(spark, tmp_path, monkeypatch, job):
    input_dir = write_inputs(tmp_path / "in", **HISTORY)
    output_dir = tmp_path / "out"
    options = (
        {"since": datetime(2024, 9, 1)} if job is corrections.upsert_payments else {}
    )
    run = partial(job, spark, input_dir, str(output_dir), **options)
    run()
    stored = set(output_dir.glob("**/v*/*=*"))
    reads = []
    read = Table.read

    def noted_read(table, partitions=None):
        reads.append(table.folders(partitions))
        return read(table, partitions)

    monkeypatch.setattr(Table, "read", noted_read)
    name, row = INCREMENTAL_LOADS[job]
    add_input_file(tmp_path / "in", name, [row])
    assert_matches_sql(run(), SQL_BY_JOB[job], input_dir)

    # The last read is that of the result.
    opened = {Path(folder) for folders in reads[:-1] for folder in folders}
    touched = defaultdict(set)
    for folder in opened | (set(output_dir.glob("**/v*/*=*")) - stored):
        touched[folder.parents[1]].add(folder.name)
    assert len(stored) > 4
    # An amended payment leaves the partition of its first arrival for that of the new one.
    own = 2 if job in (corrections.upsert_payments, streams.rate_feed_upserts) else 1
    assert max(map(len, touched.values())) == own


def test_incremental_rating_does_nothing_without_new_input(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", **HISTORY, pricing_edits=[EDIT])
    for _ in range(2):
        corrections.rate_incremental(spark, input_dir, str(tmp_path / "out"))
        assert len(list((tmp_path / "out").glob("*/commits/*.json"))) == 2
