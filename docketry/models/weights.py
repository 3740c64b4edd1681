"""Scoring helpers for models stored as tables of ``factor``, ``level_name`` and a weight."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import fits_broadcast, lookup_join

# Models are trained on decisions before this date and evaluated on the rest.
HOLDOUT_FROM = date(2025, 1, 1)


def level_name(value: Column | str) -> Column:
    """Convert a value to a level name. Nulls map to an empty-string level, as they carry signal."""
    return F.concat_ws("", value)


def look_up_weights(
    df: DataFrame, model_df: DataFrame, factors: Mapping[str, Column | str]
) -> tuple[DataFrame, list[Column]]:
    """Join each row to its model weight for every factor. Unseen levels get a null weight."""
    can_broadcast = fits_broadcast(model_df)
    df = df.withColumns(
        {f"_{name}": level_name(value) for name, value in factors.items()}
    )
    for name in factors:
        factor_df = model_df.filter(F.col("factor") == name).drop("factor")
        weights_df = factor_df.toDF(f"_{name}", f"_{name}_weight")
        df = lookup_join(df, weights_df, [f"_{name}"], small=can_broadcast)
    return df, [F.col(f"_{name}_weight") for name in factors]
