"""Test that streaming jobs match batch results regardless of batching, order or restarts."""

import json
from datetime import date
from decimal import Decimal

import pytest

from feeline import PriceBook, Table
from feeline.plans import streams
from feeline.session import ROCKSDB_STATE_STORE, STATE_STORE_SETTING
from feeline.sources.inputs import read_inputs, stream_input
from feeline.sources.schemas import CUSTOM_PRICING, DEFAULT_PRICING, PAYMENTS
from feeline.streaming.revenue import DailyRevenue
from tests.compare import assert_matches_sql
from tests.faults import stopping_after
from tests.hostile import generate_adversarial_tables
from tests.statements import SQL_BY_JOB
from tests.tables import add_input_file, payment, write_inputs

# Each job's streamed inputs, and how many tables it writes per micro-batch.
JOBS = {
    streams.rate_payment_stream: (["payments"], 1),
    streams.rate_stream_live_rules: (["payments", "custom_pricing"], 2),
    streams.ingest_payment_feed: (["payment_feed"], 2),
    streams.rate_feed_upserts: (["payment_feed"], 2),
    streams.stream_daily_revenue: (["payments"], 1),
    streams.stream_unbilled_payments: (["payments", "billed_fees"], 1),
    streams.stream_pricing_changes: (["custom_pricing"], 2),
    streams.stream_active_pricing: (["pricing_edits"], 3),
}

VALID_JSON_FIELDS = '"payment_id":"p","payment_date":"2025-01-31"'
ESCAPED_VOLUME_KEY = r"t\u006ftal_volume"
INVALID_AMOUNTS = ["", " 1", "+1", "1.", "1\n", "\N{ARABIC-INDIC DIGIT ONE}"]
# Synthetic (payload, expected status) pairs. Most payloads are deliberately invalid.
MESSAGES = [
    (f"{{{VALID_JSON_FIELDS}}}", "ok"),
    (f' \n{{{VALID_JSON_FIELDS},"meta":{{"payment_id":null,"n":[1,2.50]}}}} ', "ok"),
    (f'{{"payment_id":null,{VALID_JSON_FIELDS},"total_volume":null}}', "ok"),
    (f'{{{VALID_JSON_FIELDS},"{ESCAPED_VOLUME_KEY}":12345678.50}}', "ok"),
    (f'{{{VALID_JSON_FIELDS},"{ESCAPED_VOLUME_KEY}":1.500}}', "bad_volume"),
    *(
        (f'{{{VALID_JSON_FIELDS},"meta":{"[" * n}{"]" * n}}}', "ok")
        for n in (1200, 50_000)
    ),
    (f'{{{VALID_JSON_FIELDS},"meta":{"[" * 1200}{"]" * 1199}}}', "malformed"),
    (f'{{{VALID_JSON_FIELDS},"meta":{{"a":1,2}}}}', "malformed"),
    (f'{{{VALID_JSON_FIELDS},"meta":[1,]}}', "malformed"),
    (None, "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ('"text"', "malformed"),
    (f"[{{{VALID_JSON_FIELDS}}}]", "malformed"),
    (f"{{{VALID_JSON_FIELDS}", "malformed"),
    (f"{{{VALID_JSON_FIELDS},}}", "malformed"),
    (f"{{{VALID_JSON_FIELDS}}} trailing", "malformed"),
    (f"{{{VALID_JSON_FIELDS}}}]", "malformed"),
    (f"{{{VALID_JSON_FIELDS}}},{{{VALID_JSON_FIELDS}}}", "malformed"),
    (f"{{{VALID_JSON_FIELDS}}},{{{VALID_JSON_FIELDS}}}]", "malformed"),
    (f'{{{VALID_JSON_FIELDS},"meta":NaN}}', "malformed"),
    (f'{{{VALID_JSON_FIELDS},"total_volume":012}}', "malformed"),
    ("{'payment_id':'p'}", "malformed"),
    ("{}", "missing_id"),
    ('{"Payment_Id":"p"}', "missing_id"),
    (f'{{{VALID_JSON_FIELDS},"payment_id":""}}', "missing_id"),
    (f'{{{VALID_JSON_FIELDS},"payment_id":null}}', "missing_id"),
    *(
        (
            f'{{"payment_id":"p","payment_date":{json.dumps(day)},"total_volume":"x"}}',
            "bad_date",
        )
        for day in (
            None,
            "2025-02-29",
            "2025-1-5",
            "2025-01-05T00:00",
            "2025-01-05\n",
            20250105,
        )
    ),
    *(
        (f'{{{VALID_JSON_FIELDS},"total_volume":{volume}}}', "bad_volume")
        for volume in (
            *map(json.dumps, INVALID_AMOUNTS),
            "1.500",
            "1e2",
            "true",
            "1" * 17,
        )
    ),
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_handles_out_of_order_input_and_mid_batch_failure(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("feeline.streaming.base.FOLDERS_PER_COMPACTION", 3)
    streamed_inputs, writes_per_batch = JOBS[job]
    tables = generate_adversarial_tables(seed=2)
    first_chunks = {name: tables[name][0::3] for name in streamed_inputs}
    input_dir = write_inputs(tmp_path / "in", **tables | first_chunks)
    output_dir = str(tmp_path / "out")
    assert_matches_sql(job(spark, input_dir, output_dir), SQL_BY_JOB[job], input_dir)

    for chunk_index in (1, 2):
        for name in streamed_inputs:
            add_input_file(tmp_path / "in", name, tables[name][chunk_index::3])
    with stopping_after(commits=writes_per_batch - 1):
        job(spark, input_dir, output_dir, files_per_batch=1)
    resumed_df = job(spark, input_dir, output_dir, files_per_batch=1)
    assert_matches_sql(resumed_df, SQL_BY_JOB[job], input_dir)

    # Delete the last batch's checkpoint commit to force a replay.
    for commit_file in (tmp_path / "out").glob("**/checkpoint/commits/*2*"):
        commit_file.unlink()
    assert_matches_sql(job(spark, input_dir, output_dir), SQL_BY_JOB[job], input_dir)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_daily_revenue,
        streams.stream_unbilled_payments,
        streams.rate_feed_upserts,
    ],
)
def test_uses_rocksdb_state_store_by_default(
    spark, hostile_dir, tmp_path, set_option, job
):
    # Set the option first so that the fixture restores it after the test.
    set_option(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    spark.conf.unset(STATE_STORE_SETTING)
    conf_before = spark.conf.getAll
    assert_matches_sql(
        job(spark, hostile_dir, str(tmp_path)), SQL_BY_JOB[job], hostile_dir
    )
    [offsets_file] = tmp_path.glob("*/checkpoint/offsets/0")
    assert ROCKSDB_STATE_STORE in offsets_file.read_text()
    assert spark.conf.getAll == conf_before


def test_stream_starts_with_empty_source_folder(spark, tmp_path):
    (tmp_path / "payment_feed.parquet").mkdir()
    output_dir = str(tmp_path / "out")
    assert streams.ingest_payment_feed(spark, str(tmp_path), output_dir).count() == 0
    add_input_file(
        tmp_path,
        "payment_feed",
        [{"message_id": 1, "payload": f"{{{VALID_JSON_FIELDS}}}"}],
    )
    assert streams.ingest_payment_feed(spark, str(tmp_path), output_dir).count() == 1


def test_stream_discovers_partition_columns(spark, hostile_dir, tmp_path):
    for name in ("custom_pricing", "default_pricing"):
        add_input_file(tmp_path, name, generate_adversarial_tables(seed=1)[name])
    [payments] = read_inputs(spark, hostile_dir, PAYMENTS)
    payments.write.partitionBy("payment_date").parquet(f"{tmp_path}/payments.parquet")
    job = streams.rate_payment_stream
    assert_matches_sql(job(spark, str(tmp_path)), SQL_BY_JOB[job], hostile_dir)


def test_running_stream_updates_output_table(spark, tmp_path):
    first = payment("first", "A", "2024-01-01")
    input_dir = write_inputs(tmp_path / "in", payments=[first])
    book = PriceBook.standard(
        *read_inputs(spark, input_dir, CUSTOM_PRICING, DEFAULT_PRICING)
    )
    job = DailyRevenue(
        stream_input(spark, input_dir, PAYMENTS, 10), book, str(tmp_path / "out")
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().first().n_payments == 1
        add_input_file(
            tmp_path / "in", "payments", [first, payment("late", "A", "2024-01-01")]
        )
        query.processAllAvailable()
        assert job.result().first().n_payments == 2
    finally:
        query.stop()


def test_assigns_statuses_and_quarantines_invalid_messages(spark, tmp_path):
    feed = [
        {"message_id": n, "payload": payload} for n, (payload, _) in enumerate(MESSAGES)
    ]
    input_dir = write_inputs(tmp_path / "in", payment_feed=feed)
    rows = sorted(
        streams.ingest_payment_feed(spark, input_dir, str(tmp_path)).collect()
    )
    assert [(MESSAGES[row.message_id][0], row.status) for row in rows] == MESSAGES
    assert all(row.payment_id is None for row in rows if row.status != "ok")
    quarantine_df = Table(
        spark, str(tmp_path / "ingest_payment_feed" / "quarantine")
    ).read()
    rejected = [message for message in MESSAGES if message[1] != "ok"]
    assert [
        (row.payload, row.status) for row in sorted(quarantine_df.collect())
    ] == rejected


def test_preserves_json_number_digits_and_decodes_escapes(spark, tmp_path):
    payload = r"""{"payment_id": 1.10, "customer_id": " é\"", "payment_method_id": true,
                   "payment_date": "2024-02-29", "total_volume" : 1234567890123456.78 }"""
    input_dir = write_inputs(
        tmp_path, payment_feed=[{"message_id": 1, "payload": payload}]
    )
    [row] = streams.ingest_payment_feed(spark, input_dir).collect()
    assert row[1:-1] == ("ok", "1.10", ' é"', "true", date(2024, 2, 29))
    assert row.total_volume == Decimal("1234567890123456.78")


def test_preserves_nested_objects_and_arrays_as_raw_json(spark, tmp_path):
    customer = '{"total_volume": 1.50, "a": 2.50}'
    method = '[ 1e2 ,{"x":{}}, "]" ]'
    payload = f'{{{VALID_JSON_FIELDS},"customer_id":{customer},"payment_method_id": {method} }}'
    input_dir = write_inputs(
        tmp_path, payment_feed=[{"message_id": 1, "payload": payload}]
    )
    for job in (streams.ingest_payment_feed, streams.rate_feed_upserts):
        [row] = job(spark, input_dir).collect()
        assert (row.customer_id, row.payment_method_id) == (customer, method)
        assert row.total_volume is None
