"""Data quality: row-level contracts, table-level checks and freshness."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import seconds_between

# Freshness thresholds: how long a table can go without new data before a warning or an error.
WARN_AFTER = timedelta(hours=6)
ERROR_AFTER = timedelta(hours=24)

# Maps each rejection reason to the condition that a row must satisfy, in evaluation order.
Contract = Mapping[str, Column]


class Check(NamedTuple):
    """A named data quality check. Each row for which ``fails`` is true counts as a failure."""

    name: str
    fails: Column


def session_contract() -> Contract:
    """Return the contract that a session must satisfy to be loaded into silver."""
    return {
        "null_user": F.col("user_id").isNotNull(),
        "null_session": F.col("session_id").isNotNull(),
        "no_events": F.col("event_count") > 0,
        "null_revenue": F.col("revenue").isNotNull(),
        "negative_revenue": F.col("revenue") >= 0,
    }


def first_violation(contract: Contract) -> Column:
    """Return a row's first rejection reason, or null. A null condition counts as a violation."""
    violations = [
        F.when(~rule.eqNullSafe(True), reason) for reason, rule in contract.items()
    ]
    return F.coalesce(*violations)


def valid_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions that satisfy the session contract."""
    return sessions.filter(first_violation(session_contract()).isNull())


def split_by_contract(
    df: DataFrame, contract: Contract, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and quarantined rows tagged with ``reason`` and ``quarantined_at``."""
    reason = first_violation(contract)
    audit_columns = {"reason": reason, "quarantined_at": F.lit(now)}
    return df.filter(reason.isNull()), df.filter(reason.isNotNull()).withColumns(
        audit_columns
    )


def count_outcomes(
    df: DataFrame, contract: Contract, count_col: str = "rows"
) -> DataFrame:
    """Count the 'valid' rows and the rows rejected for each reason, including zero counts."""
    outcomes = ["valid", *contract]
    labeled = df.select(
        F.coalesce(first_violation(contract), F.lit("valid")).alias("outcome")
    )
    counts = labeled.agg(
        *[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes]
    )
    return counts.unpivot([], outcomes, "outcome", count_col)


def not_null(column: str) -> Check:
    """Build a check that the column is not null."""
    return Check(f"{column}_not_null", F.col(column).isNull())


def accepted_range(
    column: str, lowest: float | None = None, highest: float | None = None
) -> Check:
    """Build a check that the column is within the given inclusive bounds. Nulls pass."""
    value = F.col(column)
    return Check(f"{column}_range", (value < F.lit(lowest)) | (value > F.lit(highest)))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in one pass and return ``check_name``, ``failures`` and ``passed``."""
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.count_if(check.fails).alias("failures"),
        )
        for check in checks
    ]
    failure_counts = df.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )
    return failure_counts.withColumn("passed", F.col("failures") == 0)


def freshness(
    df: DataFrame,
    column: str,
    check_times: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Classify the age of the latest ``column`` value at each check time: 'pass', 'warn', 'error'.

    The status is 'error' if the table is empty or the column is all null.
    """
    age = F.col("age_seconds")
    status = (
        F.when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return (
        df.agg(F.max(column).alias("newest"))
        .select(F.explode(F.lit(list(check_times))).alias("checked_at"), "newest")
        .withColumn("age_seconds", seconds_between("newest", "checked_at"))
        .withColumn("status", status)
    )
