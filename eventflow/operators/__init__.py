"""Reusable DataFrame operators."""

from eventflow.operators.asof import asof_join
from eventflow.operators.prefix import keyed_running
from eventflow.operators.store import latest_per_key

__all__ = ["asof_join", "keyed_running", "latest_per_key"]
