"""Render Python values as SQL literals."""

import json


def array_literal(values: list, element_type: str) -> str:
    """Return SQL for a possibly nested list of numbers, in a form Spark can constant-fold."""
    return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"
