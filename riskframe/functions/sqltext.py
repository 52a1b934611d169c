"""Helpers to write large expressions as Spark SQL text.

A wide CASE chain or a hundred aggregates built call by call through the
Python Column API costs one round trip to the JVM per call; the same
expression written as SQL text is parsed once by ``F.expr``. The plans are
identical, so the library writes its big generated expressions as text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"


def dlit(x: float | None) -> str:
    """An exact double literal (or a typed null)."""
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"CAST('{x!r}' AS DOUBLE)"


def slit(s: str | None) -> str:
    """A string literal (or a typed null)."""
    if s is None:
        return "CAST(NULL AS STRING)"
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lit_sql(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, int):
        return f"CAST({v} AS BIGINT)" if abs(v) >= 2 ** 31 else str(v)
    if isinstance(v, float):
        return dlit(v)
    return slit(str(v))


def in_list(expr: str, values: list) -> str:
    return f"({expr} IN ({', '.join(lit_sql(v) for v in values)}))"


def case(branches: list[tuple[str, str]], otherwise: str | None = None) -> str:
    """``CASE WHEN c1 THEN v1 ... ELSE otherwise END``."""
    if not branches:
        return otherwise or "NULL"
    body = " ".join(f"WHEN {c} THEN {v}" for c, v in branches)
    tail = f" ELSE {otherwise}" if otherwise is not None else ""
    return f"CASE {body}{tail} END"


def range_cond(x: str, lower: float | None, upper: float | None) -> str:
    """``lower <= x < upper`` with null bounds unbounded."""
    parts = []
    if lower is not None:
        parts.append(f"{x} >= {dlit(lower)}")
    if upper is not None:
        parts.append(f"{x} < {dlit(upper)}")
    return " AND ".join(parts) if parts else "TRUE"


def E(sql: str) -> Column:
    return F.expr(sql)
