"""Spark session utilities: shared scratch space, parallelism and small DataFrames."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.sources.storage import StorageFolder

_MAX_CONCURRENT_JOBS = 8
_MAX_SKETCHES = 8000

_contexts_with_package = WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. The library itself works with any session."""
    builder = SparkSession.builder.appName("docketry").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=settings or {}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Threads that set the same keys need a lock."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new location under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docketry-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it without installing it.

    Skipped if the package was loaded from an archive, since it was then submitted with the job.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            name = module.relative_to(package_dir.parent).as_posix()
            archive.writestr(name, module.read_bytes())
    folder = StorageFolder(spark, create_scratch_folder(spark, "code"))
    name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    sc.addPyFile(folder / name)
    _contexts_with_package.add(sc)


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Create or replace a Parquet table and return a DataFrame that reads from it.

    The ``_SUCCESS`` marker is always written, since readers use it to skip incomplete tables.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    StorageFolder(rows.sparkSession, location).fill(writer.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space so they are computed once and survive executor loss."""
    return write_table(rows, create_scratch_folder(rows.sparkSession, label))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when input size is a poor predictor of cost.

    Local mode gains nothing from more tasks than cores. A cluster may still be allocating
    executors, so ``spark.sql.shuffle.partitions`` serves as a lower bound there.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def coalesce_for_sketch(rows: DataFrame) -> DataFrame:
    """Cap the partition count before a sketch aggregation, without a shuffle.

    A single task merges all per-partition sketches, and would be overloaded by an input with a
    million file splits.
    """
    return rows.coalesce(_MAX_SKETCHES)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to keep Python out of the plan."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
