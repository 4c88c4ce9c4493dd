"""Reusable DataFrame operators."""

from mercatus.operators.components import connected_components
from mercatus.operators.keys import spread_null_key
from mercatus.operators.latest import latest_per_key

__all__ = ["connected_components", "spread_null_key", "latest_per_key"]
