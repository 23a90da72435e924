"""Small, randomly generated input tables with many ties, nulls, extreme values and hot keys."""

import json
from datetime import UTC, date, datetime, time, timedelta
from random import Random

_CUSTOMERS = ["hot"] * 6 + ["a", "A", "a ", "b", "c", "é", "", None]
_METHODS = ["card"] * 6 + ["bank", "bank", "Card", "", None]
_CURRENCIES = ["USD", "USD", "USD", "JPY", "usd", None]
_FIXED_RATES = ["0.1", "0.1", "0.25", "0.3333", "0.7", "0", "-0.05", None]
_VARIABLE_RATES = [
    "0.01",
    "0.01",
    "0.0125",
    "0.011",
    "0.0129",
    "0.0299",
    "0",
    "-0.0025",
    None,
]
_VOLUMES = [
    "100",
    "100",
    "0.01",
    "33.33",
    "250.5",
    "999.99",
    "123456789012.34",
    "0",
    "-50",
    None,
]
_FEE_BOUNDS = ["0.3", "1.5", "2.0005", "25", "-1", None, None, None]
_EDGE_CASE_DATES = [
    None,
    None,
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(9999, 12, 30),
    date.max,
]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    factory = _RowFactory(Random(seed))
    hot_key = {
        "customer_id": "hot",
        "payment_method_id": "card",
        "payment_date": factory.days[2],
    }
    hot_key_payments = [factory.payment() | hot_key] * 60
    return {
        "payments": factory.with_copies([factory.payment() for _ in range(500)])
        + hot_key_payments,
        "custom_pricing": [factory.rule(i) for i in factory.shuffled(220)],
        "default_pricing": [factory.rule(i) for i in factory.shuffled(30)],
        "partner_pricing": [factory.rule(i) for i in factory.shuffled(20)],
        "pricing_edits": factory.with_copies(
            [factory.edit(i) for i in factory.shuffled(90)]
        ),
        "customer_contracts": [
            factory.contract(customer_id)
            for customer_id in ("hot", "a", "A", "b", "", "idle")
        ],
        "billed_fees": factory.with_copies(
            [factory.billing_line(i) for i in range(300)]
        ),
        "payment_feed": [factory.message(i) for i in factory.shuffled(200)],
        "checkouts": factory.with_copies([factory.checkout(i) for i in range(400)]),
        "method_costs": [factory.cost(i) for i in range(15)],
        "volume_tiers": [factory.tier(i) for i in range(14)],
        "fx_rates": [factory.quote(i) for i in factory.shuffled(60)],
    }


class _RowFactory:
    def __init__(self, rng: Random):
        self.random = rng
        self.pick = rng.choice
        base_dates = [
            date(2023, 9, 1) + timedelta(rng.randrange(500)) for _ in range(10)
        ]
        base_dates += [
            date(2023, 12, 31),
            date(2024, 2, 29),
            date(2024, 6, 30),
            date(2024, 12, 31),
        ]
        # Cover dates on and adjacent to the boundaries of the 30-day and 90-day windows.
        self.days = [
            day + timedelta(offset)
            for day in base_dates
            for offset in (-90, -30, 0, 1, 2, 29, 89)
        ]

    def shuffled(self, count: int) -> list[int]:
        return self.random.sample(range(count), count)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.random.choices(rows, k=len(rows) // 10) + [rows[0]] * 12
        )
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def day(self) -> date | None:
        return self.pick(_EDGE_CASE_DATES if self.random.random() < 0.06 else self.days)

    def moment(self) -> datetime:
        return datetime.combine(
            self.pick(self.days), time(self.pick([0, 3, 4, 5, 23])), UTC
        )

    def payment_id(self) -> str | None:
        return self.pick(
            ["hot", None, "", *(str(self.random.randrange(400)) for _ in range(17))]
        )

    def payment(self) -> dict:
        return {
            "payment_id": self.payment_id(),
            "customer_id": self.pick(_CUSTOMERS),
            "payment_method_id": self.pick(_METHODS),
            "payment_date": self.day(),
            "total_volume": self.pick(_VOLUMES),
            "currency": self.pick(_CURRENCIES),
            "paid_at": self.pick([self.moment(), self.moment(), None]),
            "received_at": self.moment(),
        }

    def rule(self, pricing_id: int) -> dict:
        start_date = self.day()
        duration_days = [-3, 0, 1, 1, 2, 28, 29, 30, 60, 200]
        end_date = (
            start_date + timedelta(self.pick(duration_days))
            if start_date and start_date.year < 9999
            else None
        )
        outlier_rate = (
            self.pick(["0.3", "2.5"]) if self.random.random() < 0.02 else None
        )
        return {
            "pricing_id": pricing_id,
            "customer_id": self.pick(_CUSTOMERS),
            "partner_id": self.pick(["p1", "p2", None]),
            "payment_method_id": self.pick(_METHODS),
            "starts_at": start_date,
            "ends_at": self.pick([end_date] * 14 + [self.day(), self.day(), None]),
            "fixed_rate": self.pick(_FIXED_RATES),
            "variable_rate": outlier_rate or self.pick(_VARIABLE_RATES),
            "min_fee": self.pick(_FEE_BOUNDS),
            "max_fee": self.pick(_FEE_BOUNDS),
            "recorded_at": self.moment(),
            "changed_by": self.pick(["analyst", None]),
            "reason": self.pick(["promo", " Promo ", "PROMO\t", " ", None]),
        }

    def edit(self, edit_id: int) -> dict:
        pricing_id = self.random.randrange(170, 240)
        if self.random.random() < 0.3:
            fields = {
                "op": "delete",
                "pricing_id": pricing_id,
                "recorded_at": self.moment(),
            }
        else:
            fields = {
                "op": self.pick(["upsert", "upsert", "DELETE"]),
                **self.rule(pricing_id),
            }
        return {"edit_id": edit_id, **fields}

    def contract(self, customer_id: str) -> dict:
        start_dates = [date(2020, 2, 29), date(2022, 12, 31), self.pick(self.days)]
        return {
            "customer_id": customer_id,
            "partner_id": self.pick(["p1", "p2", None]),
            "segment": self.pick(["small", None]),
            "contract_start": None if customer_id == "b" else self.pick(start_dates),
            "closed_on": self.pick([self.day(), None]),
        }

    def billing_line(self, line_id: int) -> dict:
        return {
            "line_id": line_id,
            "payment_id": self.payment_id(),
            "billed_fee": self.pick(["1.10", "1.11", "1.12", "0", "-1.10", None]),
            "billed_at": self.moment()
            + timedelta(hours=168, microseconds=self.pick([0, 1])),
        }

    def message(self, message_id: int) -> dict:
        fields = self.payment()
        # Deliberately include malformed values and truncated payloads.
        fields |= self.pick(
            [{}] * 8 + [{"payment_date": "2024-02-30"}, {"total_volume": "1,5"}]
        )
        payload = json.dumps(fields, default=str)
        return {
            "message_id": message_id,
            "received_at": datetime(2025, 1, self.pick([1, 2, 3]), tzinfo=UTC),
            "payload": self.pick(
                [payload] * 12 + [payload[:-1], f"[{payload}]", "", None]
            ),
        }

    def checkout(self, checkout_id: int) -> dict:
        return {
            "checkout_id": checkout_id,
            "customer_id": self.pick(_CUSTOMERS),
            "payment_method_id": self.pick(_METHODS),
            "checkout_date": self.day(),
            "amount": self.pick(_VOLUMES),
            "outcome": self.pick(["paid", "paid", "Paid", "abandoned", "fraud", None]),
        }

    def cost(self, cost_id: int) -> dict:
        rule = self.rule(cost_id)
        costs = {
            "fixed_cost": rule["fixed_rate"],
            "variable_cost": rule["variable_rate"],
        }
        return {"cost_id": cost_id, **rule, **costs}

    def tier(self, tier_id: int) -> dict:
        return {
            "tier_id": tier_id,
            "payment_method_id": self.pick(_METHODS),
            "tier": self.pick([1, 2, 3, None]),
            "lo": self.pick(["-50", "0", "100", "200", "1000", None]),
            "hi": self.pick(["100", "200", "500", "5000", None]),
            "variable_rate": self.pick(_VARIABLE_RATES),
        }

    def quote(self, quote_id: int) -> dict:
        return {
            "quote_id": quote_id,
            "currency": self.pick(_CURRENCIES),
            "quoted_on": self.day(),
            "fx_rate": self.pick(["1", "1.05", "0.999999", "163.123457", None]),
        }
