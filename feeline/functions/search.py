"""Binary search over sorted constants."""

import json
from collections.abc import Sequence


def bucket_index(value: str, bounds: Sequence[int]) -> str:
    """Count the ascending ``bounds`` that are at most ``value``, by binary search; 0 for null."""
    bounds_array = f"from_json('{json.dumps(list(bounds))}', 'array<bigint>')"
    steps = ", ".join(str(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1))
    next_index = f"IF(get({bounds_array}, _passed + _step - 1) <= {value}, _passed + _step, _passed)"
    return f"aggregate(array({steps}), 0, (_passed, _step) -> {next_index})"
