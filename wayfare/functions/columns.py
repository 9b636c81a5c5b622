"""Helpers for aliasing expressions, deriving columns and assigning reason codes to rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[str]:
    """Alias each expression with its keyword for `selectExpr`; later expressions may reference earlier aliases."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased `Column` per keyword argument, for `groupBy` and `agg`."""
    return [F.expr(expression) for expression in aliased_exprs(**expressions)]


def derive(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument. Intended for use with `DataFrame.transform`."""
    return frame.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def first_matching_reason(otherwise: str | None = None, **conditions: str) -> str:
    """Build a CASE expression returning the name of the first true condition, or `otherwise` if none match."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return f"CASE {cases} ELSE '{otherwise}' END" if otherwise else f"CASE {cases} END"
