"""Partitioning schemes for stored tables, chosen so merges and reads can prune partitions.

Tables that grow with the number of payments are partitioned by time. Rules of any age can be
corrected, so they are hash-bucketed by their lookup key.
"""

from feeline.functions.dates import month_start, utc_date
from feeline.sources.tables import Partitioning


def partition_by_key_bucket(*keys: str, num_buckets: int = 16) -> Partitioning:
    """Hash-partition by ``keys``. Use more buckets for larger tables: loads rewrite whole ones."""
    return Partitioning(
        "key_bucket", f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"
    )


BY_PAYMENT_MONTH = Partitioning("payment_month", month_start("payment_date"))
BY_RECEIVED_MONTH = Partitioning("received_month", month_start(utc_date("received_at")))
BY_RECEIVED_WEEK = Partitioning(
    "received_week", f"trunc({utc_date('received_at')}, 'WEEK')"
)
BY_RECEIVED_DAY = Partitioning("received_day", utc_date("received_at"))
BY_MONTH = Partitioning("calendar_month", "month")
BY_PAYMENT_YEAR = Partitioning("payment_year", "year(payment_date)")
BY_PAYMENT_ID = partition_by_key_bucket("payment_id")
BY_RULE_ID = partition_by_key_bucket("pricing_id")
BY_PAIR = partition_by_key_bucket("customer_id", "payment_method_id")
