"""Stored tables whose rows are replaced by key, such as by sample.

Every replacement writes only its own rows, as a new version beside the earlier ones,
and then lists its keys. The rows of a key are those of the latest version that lists
it; readers leave out the earlier ones. The cost of a replacement so depends on its own
size, however large the table has grown. A version counts once its keys are
listed: one that was not finished is written over by the next, and applying the same
replacement twice gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "version"
DEFAULT_BUCKETS = 64


@dataclass
class KeyedStore:
    """A Parquet table at ``path`` whose rows are replaced per ``key`` value.

    Each replacement is kept in ``buckets`` files at most.
    """

    spark: SparkSession
    path: str
    key: str = "sample_id"
    buckets: int = DEFAULT_BUCKETS

    def _versions(self) -> list[int]:
        """The versions that count, in order; none if there is no table."""
        try:
            listed = self.spark.read.parquet(f"{self.path}/keys")
        except AnalysisException:
            return []
        return sorted(row[0] for row in listed.select(VERSION).distinct().collect())

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.path}/rows").where(F.col(VERSION).isin(self._versions()))
        listed = self.spark.read.parquet(f"{self.path}/keys")
        latest = listed.groupBy(self.key).agg(F.max(VERSION).alias("latest"))
        # Only keys that were replaced are looked up, not all of them.
        replaced = listed.join(latest, self.key).where(F.col(VERSION) < F.col("latest")).select(self.key, VERSION)
        return rows.join(replaced, [self.key, VERSION], "left_anti").drop(VERSION)

    def read_as(self, columns: list[str]) -> DataFrame:
        return self.read().select(*columns)

    def _write(self, rows: DataFrame) -> int:
        version = max(self._versions(), default=0) + 1
        rows.coalesce(self.buckets).write.mode("overwrite").parquet(f"{self.path}/rows/{VERSION}={version}")
        return version

    def _list(self, keys: DataFrame, version: int, mode: str) -> None:
        listed = keys.select(self.key).distinct().withColumn(VERSION, F.lit(version))
        listed.coalesce(1).write.mode(mode).parquet(f"{self.path}/keys")

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole table (replacing any earlier table)."""
        version = self._write(rows)
        written = self.spark.read.parquet(f"{self.path}/rows/{VERSION}={version}")
        # A key that is null stands for the table itself, so that one without rows exists too.
        self._list(written.select(self.key).unionByName(written.sparkSession.range(1).select(
            F.lit(None).cast("string").alias(self.key))), version, "overwrite")

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all rows of the ``key`` values in ``keys`` by ``rows``.

        ``keys`` lists every key being replaced (also those that now have no
        rows); ``rows`` holds the new rows of those keys.
        """
        self._list(keys, self._write(rows), "append")
