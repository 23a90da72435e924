"""Declared schemas of the input tables. All columns are nullable."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


@dataclass(frozen=True)
class InputTable:
    """An input table's name, required columns, and optional columns that only some jobs need."""

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def schema_for(self, found: StructType) -> StructType:
        """Return the read schema, treating ``TIMESTAMP_NTZ`` values in declared columns as UTC."""
        return StructType(
            [
                (
                    StructField(column.name, TimestampType())
                    if column.name in self.columns
                    and column.dataType == TimestampNTZType()
                    else column
                )
                for column in found
            ]
        )

    def validate(self, schema: StructType) -> None:
        """Raise ``SchemaError`` if a required column is missing or has the wrong data type."""
        actual_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        errors = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in self.required.items()
            if actual_types.get(name) != expected_type
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")


_RANGE_SCHEMA = {"starts_at": "date", "ends_at": "date"}
_RULE_SCHEMA = {
    "payment_method_id": "string",
    **_RANGE_SCHEMA,
    "fixed_rate": "decimal(10,4)",
    "variable_rate": "decimal(10,4)",
}
_OPTIONAL_RULE_SCHEMA = {
    "pricing_id": "bigint",
    "min_fee": "decimal(18,4)",
    "max_fee": "decimal(18,4)",
    "recorded_at": "timestamp",
}

PAYMENTS = InputTable(
    "payments",
    {
        "payment_id": "string",
        "customer_id": "string",
        "payment_method_id": "string",
        "payment_date": "date",
        "total_volume": "decimal(18,2)",
    },
    {"currency": "string", "paid_at": "timestamp", "received_at": "timestamp"},
)
CUSTOM_PRICING = InputTable(
    "custom_pricing",
    {"customer_id": "string", **_RULE_SCHEMA},
    {
        **_OPTIONAL_RULE_SCHEMA,
        "changed_by": "string",
        "reason": "string",
        "note": "string",
    },
)
DEFAULT_PRICING = InputTable("default_pricing", _RULE_SCHEMA, _OPTIONAL_RULE_SCHEMA)
PARTNER_PRICING = InputTable(
    "partner_pricing",
    {"partner_id": "string", **_RULE_SCHEMA},
    {"pricing_id": "bigint"},
)
PRICING_EDITS = InputTable(
    "pricing_edits",
    {
        "edit_id": "bigint",
        "op": "string",
        "pricing_id": "bigint",
        **CUSTOM_PRICING.required,
    },
    CUSTOM_PRICING.optional,
)
CUSTOMER_CONTRACTS = InputTable(
    "customer_contracts",
    {
        "customer_id": "string",
        "partner_id": "string",
        "segment": "string",
        "contract_start": "date",
        "closed_on": "date",
    },
)
BILLED_FEES = InputTable(
    "billed_fees",
    {
        "line_id": "bigint",
        "payment_id": "string",
        "billed_fee": "decimal(18,2)",
        "billed_at": "timestamp",
    },
)
PAYMENT_FEED = InputTable(
    "payment_feed",
    {"message_id": "bigint", "received_at": "timestamp", "payload": "string"},
)
CHECKOUTS = InputTable(
    "checkouts",
    {
        "checkout_id": "bigint",
        "customer_id": "string",
        "payment_method_id": "string",
        "checkout_date": "date",
        "amount": "decimal(18,2)",
        "outcome": "string",
    },
)
METHOD_COSTS = InputTable(
    "method_costs",
    {
        "cost_id": "bigint",
        "payment_method_id": "string",
        **_RANGE_SCHEMA,
        "fixed_cost": "decimal(10,4)",
        "variable_cost": "decimal(10,4)",
    },
)
VOLUME_TIERS = InputTable(
    "volume_tiers",
    {
        "tier_id": "bigint",
        "payment_method_id": "string",
        "tier": "int",
        "lo": "decimal(18,2)",
        "hi": "decimal(18,2)",
        "variable_rate": "decimal(10,4)",
    },
)
FX_RATES = InputTable(
    "fx_rates",
    {
        "quote_id": "bigint",
        "currency": "string",
        "quoted_on": "date",
        "fx_rate": "decimal(10,6)",
    },
)
