"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr, get, transform

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, so ``agg`` can be used like ``selectExpr``."""
    return [expr(expression) for expression in expressions]


def sql_name(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Quote a string as a SQL literal. ``{`` is escaped to prevent ``${name}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def total_bytes(size_expr: str) -> str:
    """Return SQL that sums sizes as decimals to avoid bigint overflow. Empty input sums to 0."""
    return f"coalesce(sum(cast({size_expr} AS decimal(28, 0))), 0)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return get(transform(array(value), body), 0)


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter, so a document would be parsed
    twice. Spark never pushes a filter on a generator's output below that generator.
    """
    return explode(array(value))
