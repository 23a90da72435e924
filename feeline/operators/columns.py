"""Column name groups shared across operators."""

# Join keys for custom rules, which apply per customer and payment method.
CUSTOMER_METHOD_KEYS = ("customer_id", "payment_method_id")
# Join key for default rules.
METHOD_KEYS = ("payment_method_id",)

PAYMENT_COLUMNS = ("payment_id", *CUSTOMER_METHOD_KEYS, "payment_date", "total_volume")
CHANGE_COLUMNS = ("pricing_id", *CUSTOMER_METHOD_KEYS, "pricing_updated_at")
RANGE_COLUMNS = ("starts_at", "ends_at")
RATE_COLUMNS = ("fixed_rate", "variable_rate")
FEE_BOUND_COLUMNS = ("min_fee", "max_fee")
FEE_COLUMNS = ("total_fixed_fee", "total_variable_fee", "total_fee")
