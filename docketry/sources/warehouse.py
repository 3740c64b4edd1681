"""The layered warehouse: a folder of Parquet tables named ``<layer>.<table>``."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from docketry.runtime import run_concurrently, write_table
from docketry.sources.storage import StorageFolder

LAYERS = ("raw", "bronze", "silver", "gold")

_PUBLISHED_GLOB = "published/[0-9]*"


class Warehouse:
    """Manages tables under one root folder. All state lives there, so no metastore is needed.

    Each table build is written to its own folder, then published by atomically renaming a numbered
    pointer file. Readers follow the highest-numbered pointer, so they see the complete previous
    build during a rebuild or after a failed one. Only one writer per table may run at a time.

    Raw and bronze are external tables: they are identical to a retained snapshot, so a copy would
    be redundant.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = StorageFolder(spark, root)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically create or replace a table and return a DataFrame that reads from it."""
        build_path = f"{_table_folder(name)}/builds/{uuid.uuid4().hex}"
        stored_df = write_table(df, self._root / build_path)
        self._publish(name, build_path)
        return stored_df

    def attach(self, name: str, location: str) -> None:
        """Create or replace an external table over the Parquet data at ``location``."""
        self._publish(name, StorageFolder(self.spark, location).location)

    def _publish(self, name: str, location: str) -> None:
        folder = f"{_table_folder(name)}/published"
        pointers = self._pointers(name)
        next_version = int(pointers[-1].rpartition("/")[2]) + 1 if pointers else 0
        temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
        self._root.write_text(temp_path, location)
        self._root.move(temp_path, f"{folder}/{next_version:09d}")

    def _pointers(self, name: str) -> list[str]:
        return self._root.find(f"{_table_folder(name)}/{_PUBLISHED_GLOB}")

    def location(self, name: str) -> str:
        """Return the path of a table's latest published build."""
        if not (pointers := self._pointers(name)):
            raise FileNotFoundError(f"{self._root.location} has no table {name}")
        location = self._root.read_text(pointers[-1])
        return (
            self._root / location
            if location.startswith(f"{_table_folder(name)}/")
            else location
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's latest published build."""
        return self.spark.read.parquet(self.location(name))

    def tables(self, layers: Sequence[str] = LAYERS) -> list[str]:
        """List published tables, ordered by layer and then name. ``*`` matches any layer."""
        pointers = (
            path
            for layer in layers
            for path in self._root.find(f"{layer}/*/{_PUBLISHED_GLOB}")
        )
        return list(dict.fromkeys(".".join(path.split("/")[:2]) for path in pointers))

    def read_all(self) -> dict[str, DataFrame]:
        """Read all published tables into a dict keyed by name, in the same order as ``tables``."""
        names = self.tables()
        return dict(
            zip(
                names,
                run_concurrently(self.spark, *(partial(self.read, n) for n in names)),
            )
        )


def _table_folder(name: str) -> str:
    layer, _, table = name.partition(".")
    if not (layer.isidentifier() and table.isidentifier()):
        raise ValueError(f"A table is named <layer>.<table>, not {name!r}")
    return f"{layer}/{table}"
