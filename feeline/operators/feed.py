"""Parse raw payment messages into typed payments."""

from pyspark.sql import DataFrame

from feeline.frames import columns_except, extend, struct_of
from feeline.functions.payloads import parse_iso_date, parse_amount, with_json_fields
from feeline.operators.columns import PAYMENT_COLUMNS

ACCEPTED = "status = 'ok'"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add a validation ``status`` and the five payment columns, which are null unless it is 'ok'.

    Values are not trimmed, case-folded or otherwise cleaned. Other statuses identify the first
    failed check: 'malformed', 'missing_id', 'bad_date' or 'bad_volume'.
    """
    field_exprs = {name: f"_fields.{name}" for name in PAYMENT_COLUMNS}
    field_exprs["payment_date"] = parse_iso_date(field_exprs["payment_date"])
    field_exprs["total_volume"] = parse_amount(field_exprs["total_volume"])
    typed = extend(
        with_json_fields(messages, "payload", PAYMENT_COLUMNS, into="_fields"),
        **field_exprs,
    )
    validated = extend(
        typed,
        status="""
            CASE WHEN _fields IS NULL THEN 'malformed'
                 WHEN coalesce(payment_id, '') = '' THEN 'missing_id'
                 WHEN payment_date IS NULL THEN 'bad_date'
                 WHEN total_volume IS NULL AND _fields.total_volume IS NOT NULL THEN 'bad_volume'
                 ELSE 'ok' END
        """,
    )
    payment_exprs = (
        f"IF({ACCEPTED}, {name}, NULL) AS {name}" for name in PAYMENT_COLUMNS
    )
    # The generator blocks predicate pushdown, so filtering on status does not reparse the payload.
    result_expr = f"inline(array({struct_of('status', *payment_exprs)}))"
    return validated.selectExpr(
        *columns_except(messages, ["status", *PAYMENT_COLUMNS]), result_expr
    )


def accepted_payments(parsed: DataFrame) -> DataFrame:
    """Return valid typed payments with their message id and arrival time."""
    return parsed.filter(ACCEPTED).selectExpr(
        "message_id", "received_at", *PAYMENT_COLUMNS
    )


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload and the rejection reason in ``status``."""
    rejected = parsed.filter(f"NOT {ACCEPTED}")
    return rejected.selectExpr("message_id", "received_at", "status", "payload")
