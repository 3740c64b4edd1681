"""Data quality checks. The ``find_*`` functions return violations, so an empty result is a pass.

Only the not-null check flags nulls. ``run_checks`` counts failures for a list of checks with one
scan of each table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.caching import built_once
from docketry.functions.rows import first_match
from docketry.operators.joins import lookup_join
from docketry.runtime import create_small_df


def find_null_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per null in ``columns``, with ``column_name`` and the ``keep`` columns."""
    null_names = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    has_null = reduce(lambda left, right: left | right, map(F.isnull, columns))
    return df.filter(has_null).select(*keep, F.explode(null_names).alias("column_name"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``n_rows`` for each distinct value, including null."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("n_rows")
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicated non-null values, checking each column independently."""
    return value_counts(df, columns).filter(
        F.isnotnull("value") & (F.col("n_rows") > 1)
    )


def find_unaccepted_values(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Return the values not in ``accepted``, with their row counts."""
    return value_counts(df.filter(~F.col(column).isin(*accepted)), [column])


def find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null ``foreign_key`` has no matching ``parent_key``."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias(foreign_key)).distinct()
    return lookup_join(
        child_df.filter(F.isnotnull(foreign_key)),
        parent_keys_df,
        [foreign_key],
        "left_anti",
    )


class FailureCountMode(StrEnum):
    """How a check counts failures: per row, per distinct value or per duplicated value."""

    ROWS = "rows"
    VALUES = "values"
    REPEATED_VALUES = "repeated values"


@dataclass(frozen=True)
class Check:
    """A single-column validation rule. Suspect values found in ``parent`` (table, column) pass."""

    number: int
    table: str
    column: str
    rule: str
    suspect: Callable[[Column], Column]
    counting: FailureCountMode
    parent: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        """The human-readable name of the check."""
        return f"{self.table}.{self.column} {self.rule}"


def not_null(number: int, table: str, column: str) -> Check:
    """Build a not-null check that counts one failure per row with a null."""
    return Check(number, table, column, "is not null", F.isnull, FailureCountMode.ROWS)


def unique(number: int, table: str, column: str) -> Check:
    """Build a uniqueness check that counts one failure per duplicated value."""
    return Check(
        number,
        table,
        column,
        "is unique",
        F.isnotnull,
        FailureCountMode.REPEATED_VALUES,
    )


def one_of(number: int, table: str, column: str, accepted: Sequence) -> Check:
    """Build an accepted-values check that counts one failure per distinct invalid value."""
    rule = "has accepted values"
    return Check(
        number,
        table,
        column,
        rule,
        lambda value: ~value.isin(*accepted),
        FailureCountMode.VALUES,
    )


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return ``check_no``, ``check_name``, ``failures`` and ``passed`` for each check.

    Each row emits only its suspect values, and all checks share one aggregation over them. Parent
    keys are unioned in as marker rows, so even referential integrity checks need no join.
    """
    finding_dfs = [
        _select_suspect_values(
            tables[name], [check for check in checks if check.table == name]
        )
        for name in dict.fromkeys(check.table for check in checks)
    ]
    finding_dfs += [
        _select_parent_values(tables, check) for check in checks if check.parent
    ]
    value_counts_df = (
        reduce(DataFrame.unionByName, finding_dfs)
        .groupBy("check_no", "value")
        .agg(F.count("*").alias("n_rows"), F.bool_or("in_parent").alias("in_parent"))
        .filter(~F.col("in_parent"))
    )

    failures_df = value_counts_df.select(
        "check_no", _failure_count_per_value(*checks).alias("failures")
    )
    zero_counts_df = create_small_df(
        value_counts_df.sparkSession,
        [(check.number, 0) for check in checks],
        "check_no int, failures bigint",
    )
    check_names = F.create_map(
        *(F.lit(part) for check in checks for part in (check.number, check.name))
    )
    totals_df = (
        zero_counts_df.unionByName(failures_df)
        .groupBy("check_no")
        .sum("failures")
        .toDF(*zero_counts_df.columns)
    )
    return totals_df.select(
        "check_no",
        F.element_at(check_names, F.col("check_no")).alias("check_name"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


@built_once
def _failure_count_per_value(*checks: Check) -> Column:
    def has_count_mode(mode: FailureCountMode) -> Column:
        return F.col("check_no").isin([c.number for c in checks if c.counting == mode])

    n_rows = F.col("n_rows")
    fails_once = has_count_mode(FailureCountMode.VALUES) | (n_rows > 1)
    return first_match(
        [(has_count_mode(FailureCountMode.ROWS), n_rows), (fails_once, 1)], 0
    )


def _build_finding(check: Check, column: str, in_parent: bool) -> Column:
    return F.struct(
        F.lit(check.number).alias("check_no"),
        F.col(column).cast("string").alias("value"),
        F.lit(in_parent).alias("in_parent"),
    )


@built_once
def _build_finding_if_suspect(check: Check) -> Column:
    return F.when(
        check.suspect(F.col(check.column)), _build_finding(check, check.column, False)
    )


def _select_suspect_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    findings = F.array(*map(_build_finding_if_suspect, checks))
    return df.select(F.inline(findings)).filter(F.isnotnull("check_no"))


def _select_parent_values(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    table, column = check.parent
    return tables[table].select(F.inline(F.array(_build_finding(check, column, True))))
