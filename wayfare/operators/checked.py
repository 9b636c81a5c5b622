"""Validation that quarantines invalid rows with a reason instead of failing the job or dropping them."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from wayfare.functions.columns import first_matching_reason


class ValidationResult(NamedTuple):
    """Valid rows, and rejected rows with a `reason` column. Both are evaluated lazily."""

    rows: DataFrame
    rejects: DataFrame


def check(frame: DataFrame, **reject_rules: str) -> ValidationResult:
    """Split a DataFrame into valid and rejected rows, using the first matching rule's name as the reason.

    Rules must never evaluate to null. Both filters are plain conditions to allow predicate pushdown.
    """
    is_invalid = " OR ".join(f"({condition})" for condition in reject_rules.values())
    rejects = frame.where(is_invalid).selectExpr(
        "*", f"{first_matching_reason(**reject_rules)} AS reason"
    )
    return ValidationResult(frame.where(f"NOT ({is_invalid})"), rejects)
