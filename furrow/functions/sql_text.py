"""Render identifiers and literals as Spark SQL strings.

Passing Spark a single string is much faster than building an expression term by term from Python.
"""

import json
import math
from collections.abc import Mapping
from typing import Any


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Render a full-precision DOUBLE literal; a bare ``1.5`` would be parsed as DECIMAL."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def typed_literal(values: Any, sql_type: str) -> str:
    """Render nested numbers as ``sql_type``. Spark constant-folds the JSON into one literal."""
    return f"from_json('{json.dumps(values)}', '{sql_type}')"


def group_literal(
    values_by_group: Mapping[int, Any], sql_type: str, group_col: str | None
) -> str:
    """Render a lookup of the ``sql_type`` value for the row's group, or group 0 if ungrouped."""
    lookup = [
        values_by_group.get(group)
        for group in range(max(values_by_group, default=0) + 1)
    ]
    return f"get({typed_literal(lookup, f'array<{sql_type}>')}, {quote_identifier(group_col) if group_col else 0})"
