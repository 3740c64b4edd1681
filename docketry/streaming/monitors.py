"""Streaming monitors for raw records: data quality, late arrivals and case sessionization."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions import labels
from docketry.functions.dates import month_text
from docketry.functions.text import is_non_empty
from docketry.operators.timelines import merge_spans
from docketry.plans import rules
from docketry.runtime import create_scratch_folder
from docketry.sources.increments import StepTable
from docketry.sources.tables import read_table
from docketry.streaming.job import PERIOD_STATE_CONF, RecordStreamJob

ALERT_THRESHOLD = Fraction("0.03")
LATE_DAYS, VERY_LATE_DAYS = 7, 90
SESSION_GAP_DAYS = 90


class _PeriodReport(RecordStreamJob):
    """An aggregate with one row per calendar period, small enough to write in full every batch."""

    output_mode = "complete"
    settings = PERIOD_STATE_CONF

    def __init__(self, spark: SparkSession, location: str, schema: str):
        super().__init__(spark, location)
        self._report = StepTable(spark, self.folder / "report", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a full snapshot of the report."""
        self._report.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the latest snapshot of the report."""
        return self._report.latest()


class QualityAlerts(_PeriodReport):
    """Counts invalid records per 7-day ingestion window, flagging rates over ``ALERT_THRESHOLD``."""

    raw_columns = ("classe", "descrtipdoc", "dthrmov", "_ingested_at")

    def __init__(self, spark: SparkSession, location: str):
        schema = (
            "window_start date, n_rows bigint, n_bad_date bigint, n_bad_type bigint, "
            "n_no_class bigint, n_faulty bigint, alert boolean"
        )
        super().__init__(spark, location, schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Count validation errors over sliding windows that start at each UTC midnight."""
        by_window = rules.clean(stream_df).groupBy(
            F.window("_ingested_at", "7 days", "1 day")
        )
        counts_df = by_window.agg(F.count("*").alias("n_rows"), *rules.error_counts())
        numerator, denominator = ALERT_THRESHOLD.as_integer_ratio()
        exceeds_threshold = (
            F.col("n_faulty") * denominator > F.col("n_rows") * numerator
        )
        window_start = F.col("window.start").cast("date")
        return counts_df.select(
            window_start.alias("window_start"),
            *counts_df.columns[1:],
            exceeds_threshold.alias("alert")
        )


class LateArrivals(_PeriodReport):
    """Tracks ingestion delay by decision month, showing when a monthly total becomes reliable."""

    raw_columns = ("dthrmov", "_ingested_at")

    def __init__(self, spark: SparkSession, location: str):
        schema = (
            "month string, n_rows bigint, n_late bigint, n_very_late bigint, max_delay_days int, "
            "last_loaded_at timestamp_ntz"
        )
        super().__init__(spark, location, schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the delay between decision and ingestion by decision month."""
        decision_date = F.col("decision_date")
        delay_days = F.datediff(F.col("_ingested_at").cast("date"), decision_date)
        by_month = (
            rules.clean(stream_df)
            .filter(decision_date.isNotNull())
            .groupBy(month_text(decision_date).alias("month"))
        )
        return by_month.agg(
            F.count("*").alias("n_rows"),
            F.count_if(delay_days > LATE_DAYS).alias("n_late"),
            F.count_if(delay_days > VERY_LATE_DAYS).alias("n_very_late"),
            F.max(delay_days).alias("max_delay_days"),
            F.max("_ingested_at").alias("last_loaded_at"),
        )


class CaseSessions(RecordStreamJob):
    """Sessionizes decisions by case, merging two sessions when a late record bridges their gap.

    Without a watermark, Spark's session windows would emit every session on every batch. Instead,
    each batch appends its own sessions without reading earlier output. Merging is order-independent,
    so sessions from all batches are merged on read, and case filters are pushed down to the scan.
    """

    raw_columns = ("numproccnj", "descrtipdoc", "dthrmov")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = "case_number string, first_date date, last_date date, n_rows bigint, n_single bigint"
        self._sessions = StepTable(spark, self.folder / "sessions", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Map each record to a single-day session."""
        return rules.clean(stream_df).select(
            "case_number",
            F.col("decision_date").alias("first_date"),
            F.col("decision_date").alias("last_date"),
            F.lit(1).alias("n_rows"),
            labels.single_judge_flag(F.col("decision_type")).alias("n_single"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the sessions within this micro-batch and write them."""
        valid_df = batch_df.filter(
            is_non_empty("case_number") & F.isnotnull("first_date")
        )
        self._sessions.write(self._merged(valid_df), batch_id)

    def result(self) -> DataFrame:
        """Return all merged sessions, including each case's open session."""
        return self._merged(self._sessions.all())

    @staticmethod
    def _merged(sessions_df: DataFrame) -> DataFrame:
        return merge_spans(
            sessions_df, ["case_number"], SESSION_GAP_DAYS, ["n_rows", "n_single"]
        )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records through the data quality monitor and return every 7-day window."""
    job = QualityAlerts(spark, create_scratch_folder(spark, "alerts-stream"))
    return job.backfill(read_table(spark, data_dir, "raw_decisions"))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records through the late-arrival monitor and return monthly metrics."""
    job = LateArrivals(spark, create_scratch_folder(spark, "lateness-stream"))
    return job.backfill(read_table(spark, data_dir, "raw_decisions"))


def stream_case_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records through sessionization and return the sessions for each case."""
    job = CaseSessions(spark, create_scratch_folder(spark, "sessions-stream"))
    return job.backfill(read_table(spark, data_dir, "raw_decisions"))
