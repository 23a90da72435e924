"""Helpers for writing small input tables. All test data is synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feeline.sources import schemas
from feeline.sources.schemas import InputTable

ALL_TABLES = {
    item.name: item for item in vars(schemas).values() if isinstance(item, InputTable)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(10,6)": pa.decimal128(10, 6),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def payment(
    payment_id, customer, day, volume="100", method="card", **overrides
) -> dict:
    return {
        "payment_id": payment_id,
        "customer_id": customer,
        "payment_method_id": method,
        "payment_date": day,
        "total_volume": volume,
        "received_at": "2024-06-01T00:00",
        **overrides,
    }


def rule(
    pricing_id, customer, start, end, fixed, variable, method="card", **overrides
) -> dict:
    return {
        "pricing_id": pricing_id,
        "customer_id": customer,
        "payment_method_id": method,
        "starts_at": start,
        "ends_at": end,
        "fixed_rate": fixed,
        "variable_rate": variable,
        "recorded_at": "2020-01-01T00:00",
        **overrides,
    }


def build_rate_change_rules(deltas: Iterable[str]) -> list[dict]:
    """Build custom rules for one customer per delta, changing its variable rate once by that delta."""
    return [
        rule(2 * i + month, str(i), date(2024, month, 1), None, f"0.{month}", rate)
        for i, delta in enumerate(deltas)
        for month, rate in ((1, Decimal(1)), (2, 1 + Decimal(delta)))
    ]


def checkout(checkout_id, customer, day, outcome) -> dict:
    return {
        "checkout_id": checkout_id,
        "customer_id": customer,
        "payment_method_id": "card",
        "checkout_date": day,
        "amount": "50",
        "outcome": outcome,
    }


def add_input_file(input_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to an input table. Values may be strings; missing columns are null."""
    columns = ALL_TABLES[table_name].columns
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    typed_rows = [
        {key: _cast_value(row.get(key), dtype) for key, dtype in columns.items()}
        for row in rows
    ]
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    temp_file = table_dir / "_draft"
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), temp_file)
    temp_file.rename(table_dir / f"part-{part_index:03d}.parquet")


def write_inputs(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, empty unless rows are provided, and return the input directory."""
    for table_name in ALL_TABLES:
        add_input_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def _cast_value(value: object, dtype: str) -> object:
    if not isinstance(value, str) or dtype == "string":
        return value
    if dtype == "date":
        return date.fromisoformat(value)
    if dtype == "timestamp":
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return Decimal(value)
