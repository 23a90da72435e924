"""Month-end close minimizes shuffling, whether a few or all payments are duplicated."""

import pytest

from feeline.operators import billing
from feeline.plans import finance
from feeline.sources.layouts import BY_PAYMENT_MONTH
from feeline.sources.tables import publish_table
from tests.compare import assert_matches_sql, assert_same_table
from tests.statements import SQL_BY_JOB


@pytest.fixture
def payments(spark):
    """Return synthetic payments with 20,000 distinct IDs, the first 100 of which appear twice."""
    return spark.range(20_100, numPartitions=7).selectExpr(
        "string(id % 20000) AS payment_id",
        "string(id % 50) AS customer_id",
        "'card' AS payment_method_id",
        "DATE'2024-01-01' + int(id % 90) AS payment_date",
        "CAST(id AS DECIMAL(18,2)) AS total_volume",
        "CAST(id % 7 - 2 AS DECIMAL(30,6)) AS total_fee",
        "'EUR' AS currency",
        "timestamp_seconds(id) AS paid_at",
        "timestamp_seconds(id) AS received_at",
    )


def test_deduplication_does_not_shuffle_unique_payments(payments):
    deduped_df = billing.deduplicate_payments(
        payments.selectExpr("*", "spark_partition_id() origin")
    )
    deduped_pdf = deduped_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert sorted(deduped_pdf.total_volume) == list(range(100, 20_100))
    assert (deduped_pdf.task != deduped_pdf.origin).sum() == 100


def test_ledger_from_stored_payments_uses_one_shuffle(payments, capsys):
    ledger_df = billing.build_ledger(payments, stored=True)
    ledger_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_table(ledger_df.toArrow(), billing.build_ledger(payments).toArrow())


def test_clustered_write_preserves_partitioning_and_session_conf(
    spark, payments, set_option, tmp_path
):
    set_option("spark.sql.session.timeZone", "America/Lima")
    df = payments.selectExpr("*", "hour(paid_at) AS hour")
    original_conf = spark.conf.getAll
    published_df = publish_table(
        df, str(tmp_path), "payments", BY_PAYMENT_MONTH, clustered=True
    )
    assert_same_table(published_df.toArrow(), df.toArrow())
    assert (
        len(list(tmp_path.glob("payments/v1-*/payment_month=2024-02-01/*.parquet")))
        == 7
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("job", [finance.month_end_close, finance.monthly_invoices])
def test_saturated_duplicate_id_filter_preserves_results(
    spark, hostile_dir, monkeypatch, job
):
    monkeypatch.setattr("feeline.operators.skew._FILTER_WORDS", 1)
    assert_matches_sql(job(spark, hostile_dir), SQL_BY_JOB[job], hostile_dir)
