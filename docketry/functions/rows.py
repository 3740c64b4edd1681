"""Multi-column expressions for ordering, hashing and comparing rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``."""
    (condition, value), *remaining_rules = rules
    case_expr = F.when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def nulls_last_key(columns: Sequence[str]) -> Column:
    """Build a struct sort key over ``columns`` with nulls last; a plain struct sorts them first."""
    return F.struct(
        *(field for name in columns for field in (F.isnull(name), F.col(name)))
    )


def row_hash(columns: Sequence[str], seed: str = "") -> Column:
    """Compute a 128-bit hash of the columns, as a struct of the bigints ``high`` and ``low``.

    Spark's hash functions skip nulls, so a null flag is hashed with each column. Otherwise, moving
    a value into an adjacent null column would not change the hash.
    """
    row = nulls_last_key(columns)
    hash_parts = (
        F.xxhash64(F.lit(f"{part}:{seed}"), row).alias(part) for part in ("high", "low")
    )
    return F.struct(*hash_parts)


def with_optimizer_barrier(expr: Column) -> Column:
    """Force ``expr`` to be evaluated exactly once, at this point in the plan.

    Spark inlines an expression into any filter on it and pushes that filter below aggregations.
    For an expensive expression, that cancels the benefit of aggregating first. Wrapping it in a
    generator blocks the predicate pushdown.
    """
    return F.explode(F.array(expr))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
