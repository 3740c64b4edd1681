"""Anomaly detection for daily loads.

Each load is scored only against earlier loads, so its result is available the same day and never
changes. Rows are first aggregated by day and body; later steps have at most one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from docketry.functions import labels
from docketry.functions.rows import concat_matching_names
from docketry.plans import rules
from docketry.runtime import materialize
from docketry.sources.tables import read_table

_RECENT_DAYS = 56
_SPREAD_DAYS = 91
_SHIFT_DAYS = 5
_WARM_UP_LOADS = 21
_IQR_IN_SIGMAS = 1.349
_SCORE_DIMENSIONS = ("size", "defect", "mix")


def score_loads(
    raw_df: DataFrame, threshold: float = 6.0, today: date | None = None
) -> DataFrame:
    """Score each daily load on its size, defect counts and distribution of bodies.

    Scores are robust z-scores. They and ``is_anomalous`` are null during the warm-up period.
    ``reasons`` lists the scores that exceed ``threshold``: two-sided for size, upper tail only for
    defect and mix. Days without data, up to ``today`` or the last load, count as empty loads and
    are flagged ``missing`` if that size is anomalous.
    """
    loads_df = _with_expected_size(
        _fill_missing_days(materialize(_aggregate_daily_loads(raw_df), "loads"), today)
    )
    n_rows = F.col("n_rows")
    recent_window = _trailing_days_window(_RECENT_DAYS)
    has_rows = n_rows > 0
    recent_rows = F.nullifzero(F.sum(n_rows).over(recent_window))
    error_residuals = [
        _standardized_residual(
            F.col(name), n_rows * (F.sum(name).over(recent_window) / recent_rows)
        )
        for name in rules.ERROR_COUNT_COLUMNS.values()
    ]
    # 8 * n_rows * (1 - overlap) is the Freeman-Tukey statistic for the distribution of bodies.
    overlap = F.try_divide("affinity", F.sqrt(n_rows) * F.sqrt(recent_rows))
    residuals_df = loads_df.withColumns(
        {
            "size": _standardized_residual(n_rows, F.col("expected_rows")),
            "defect": F.when(has_rows, F.greatest(*error_residuals)),
            "mix": F.sqrt(16 * n_rows * F.abs(1 - overlap)),
        }
    )
    scored_df = residuals_df.withColumns(
        {f"{name}_score": _robust_z_score(name) for name in _SCORE_DIMENSIONS}
    )
    flags = {name: F.col(f"{name}_score") > threshold for name in _SCORE_DIMENSIONS}
    is_size_outlier = F.abs("size_score") > threshold
    reasons = concat_matching_names(
        {
            **flags,
            "size": is_size_outlier & has_rows,
            "missing": is_size_outlier & ~has_rows,
        }
    )
    reasons = F.when(F.isnotnull("size_score"), reasons)
    return scored_df.select(
        "load_date",
        "n_rows",
        "expected_rows",
        F.try_divide("n_faulty", n_rows).alias("faulty_share"),
        *(f"{name}_score" for name in _SCORE_DIMENSIONS),
        (reasons != "").alias("is_anomalous"),
        reasons.alias("reasons"),
    )


def _trailing_days_window(
    max_days_ago: int, min_days_ago: int = 1, keys: tuple = ()
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("day_no")
        .rangeBetween(-max_days_ago, -min_days_ago)
    )


def _standardized_residual(observed: Column, expected: Column) -> Column:
    """Return the residual of a count, scaled so that Poisson noise has roughly unit variance."""
    return 2 * (F.sqrt(observed) - F.sqrt(expected))


def _aggregate_daily_loads(raw_df: DataFrame) -> DataFrame:
    """Compute daily row counts, error counts and ``affinity`` to the recent body distribution."""
    name = F.col("body_original")
    load_date = F.col("_ingested_at").cast("date")
    counts_df = (
        rules.clean(raw_df, spellings_from=raw_df)
        .groupBy(
            F.unix_date(load_date).alias("day_no"),
            F.coalesce(labels.chamber_key(name), name).alias("body"),
        )
        .agg(F.count("*").alias("n_rows"), *rules.error_counts())
    )
    recent_rows = F.zeroifnull(
        F.sum("n_rows").over(_trailing_days_window(_RECENT_DAYS, keys=("body",)))
    )
    counts_df = counts_df.withColumn("affinity", F.sqrt("n_rows") * F.sqrt(recent_rows))
    return counts_df.groupBy("day_no").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[2:])
    )


def _fill_missing_days(loads_df: DataFrame, today: date | None) -> DataFrame:
    """Add a zero-filled row for each day without a load, and derive ``load_date``."""
    last_day = F.greatest(F.max("day_no"), F.unix_date(F.lit(today).cast("date")))
    calendar_df = loads_df.agg(F.sequence(F.min("day_no"), last_day).alias("days"))
    days_df = calendar_df.select(F.explode("days").alias("day_no")).join(
        loads_df, "day_no", "left"
    )
    return days_df.na.fill(0).withColumn("load_date", F.date_from_unix_date("day_no"))


def _with_expected_size(loads_df: DataFrame) -> DataFrame:
    """Add ``expected_rows``, using whichever of three baselines is closest to the actual count.

    ``usual`` is the recent median for the same weekday. ``seasonal`` scales it by the level a year
    ago, so the court's annual recess is not flagged once it has been observed. ``shifted`` scales
    it by the latest level, so a sustained level shift is flagged only for its first few days,
    unless data stops arriving altogether.
    """
    n_rows = F.col("n_rows")
    weekday_median = F.col("usual")
    weekday_window = _trailing_days_window(
        _RECENT_DAYS, keys=(F.dayofweek("load_date"),)
    )
    median_ratio = F.percentile(F.try_divide(F.nullifzero(n_rows), weekday_median), 0.5)
    baselines = {
        "seasonal": weekday_median * median_ratio.over(_trailing_days_window(366, 364)),
        "shifted": weekday_median
        * median_ratio.over(_trailing_days_window(_SHIFT_DAYS)),
    }
    loads_df = loads_df.withColumn(
        "usual", F.percentile(n_rows, 0.5).over(weekday_window)
    ).withColumns(baselines)
    candidates = (
        F.when(
            F.isnotnull(name),
            F.struct(F.abs(n_rows - F.col(name)), F.col(name).alias("rows")),
        )
        for name in ("usual", *baselines)
    )
    return loads_df.withColumn("expected_rows", F.least(*candidates)["rows"])


def _robust_z_score(column: str) -> Column:
    """Standardise a column by the median and IQR of earlier loads, which are robust to outliers."""
    history_window = _trailing_days_window(_SPREAD_DAYS)
    quartiles = F.percentile(column, [0.25, 0.5, 0.75]).over(history_window)
    scale = F.greatest((quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS, F.lit(1.0))
    has_enough_history = F.count(column).over(history_window) >= _WARM_UP_LOADS
    return F.when(has_enough_history, (F.col(column) - quartiles[1]) / scale)


def flag_anomalous_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily loads that need manual review before they are published."""
    return score_loads(read_table(spark, data_dir, "raw_decisions"))


def flag_staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous loads in the staged feed, which has not been published yet."""
    return score_loads(read_table(spark, data_dir, "staged_decisions"))
