"""Feeline: fees, price changes and data quality for pricing rules that change over time."""

from feeline.operators.price_book import PriceBook, RuleSource
from feeline.session import build_session
from feeline.sources.schemas import SchemaError
from feeline.sources.tables import Table

__all__ = ["PriceBook", "RuleSource", "SchemaError", "Table", "build_session"]
