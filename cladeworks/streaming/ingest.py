"""Continuous ingestion of landed report rows with Structured Streaming.

Rows of ``report_lines`` land as Parquet files in a folder, in ``landed_at``
order. Each micro-batch is handled by ``foreachBatch``:

1. rows of the batch plus the rows staged by the previous batch;
2. a delivery is complete once a row with a later ``landed_at`` has arrived; the
   deliveries at the batch's latest ``landed_at`` are staged for the next batch;
3. complete deliveries are extracted on their own and replace, per sample or
   file, the rows of the stored tables: abundance, summary, rank reads, alerts
   and the delivery register (:class:`cladeworks.plans.store.KeyedStore`).

Progress lives in the stream checkpoint, so a stopped ingest resumes where it
stopped; every step replaces rows by key, so a replayed batch changes nothing.
:meth:`ReportIngest.finish` treats the staged deliveries as complete once the
source is known to be exhausted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cladeworks import schema as S
from cladeworks.plans.extract import ABUNDANCE_COLUMNS, SUMMARY_COLUMNS, extract
from cladeworks.plans.profile import READS_COLUMNS, profile_taxonomy
from cladeworks.plans.store import KeyedStore
from cladeworks.session import checkpoint_root, stored
from cladeworks.sources.landed import is_report_file, report_sample_id

LANDED_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp_ntz"


@dataclass
class ReportIngest:
    """Ingest of a landing folder into stored tables under ``state``."""

    spark: SparkSession
    landing: str
    state: str
    max_files_per_trigger: int | None = None
    buckets: int = 64
    stores: dict = field(init=False)

    def __post_init__(self):
        base = self.state.rstrip("/")
        self.stores = {
            "abundance": KeyedStore(self.spark, f"{base}/abundance", "sample_id", self.buckets),
            "summary": KeyedStore(self.spark, f"{base}/summary", "sample_id", self.buckets),
            "rank_reads": KeyedStore(self.spark, f"{base}/rank_reads", "sample_id", self.buckets),
            "alerts": KeyedStore(self.spark, f"{base}/alerts", "file_name", self.buckets),
            "deliveries": KeyedStore(self.spark, f"{base}/deliveries", "file_name", self.buckets),
        }
        self._pending = f"{base}/pending"
        self._checkpoint = f"{base}/_stream"

    # Reading results -------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        store = self.stores[name]
        if store.exists():
            return store.read()
        empty = {
            "abundance": ", ".join([*(f"`{c}` string" for c in ["sample_id", *S.RANKS]), "reads bigint"]),
            "summary": "sample_id string, line_no bigint, Label string, Name string, reads bigint",
            "rank_reads": ", ".join(["`rank` string", *(f"`{c}` string" for c in S.RANKS),
                                     "sample_id string", "reads bigint", "pct double"]),
            "alerts": "file_name string, sample_id string, line_no bigint, reason string",
            "deliveries": "file_name string, landed_at timestamp_ntz",
        }[name]
        return self.spark.createDataFrame([], empty)

    # Running -----------------------------------------------------------------------

    def run(self, available_now: bool = True, timeout: float | None = None) -> None:
        """Process the landing folder; with ``available_now`` stop when it is drained."""
        checkpoint_root(self.spark)
        reader = self.spark.readStream.schema(LANDED_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        writer = (
            reader.parquet(self.landing).writeStream
            .foreachBatch(self._batch)
            .option("checkpointLocation", self._checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        query = writer.start()
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()

    def finish(self) -> None:
        """Apply the staged deliveries as complete (the source is exhausted)."""
        staged = self._latest_pending(None)
        if staged is not None:
            self._apply(staged)

    # Batch logic ---------------------------------------------------------------------

    def _pending_epochs(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._pending)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        epochs = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                epochs.append(int(name.split("=", 1)[1]))
        return sorted(epochs)

    def _latest_pending(self, before: int | None) -> DataFrame | None:
        epochs = [e for e in self._pending_epochs() if before is None or e < before]
        if not epochs:
            return None
        try:
            return self.spark.read.schema(LANDED_SCHEMA).parquet(f"{self._pending}/epoch={epochs[-1]}")
        except AnalysisException:
            return None

    def _batch(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(is_report_file("file_name")).select("file_name", "line_no", "line", "landed_at")
        staged = self._latest_pending(epoch_id)
        if staged is not None:
            rows = rows.unionByName(staged)
        rows = stored(rows)
        newest = rows.agg(F.max("landed_at").cast("string")).first()[0]
        if newest is None:
            return
        # As text, so that no time zone is applied on the way.
        newest = F.lit(newest).cast("timestamp_ntz")
        self._apply(rows.where(F.col("landed_at") < newest))
        rows.where(F.col("landed_at") == newest).write.mode("overwrite").parquet(
            f"{self._pending}/epoch={epoch_id}"
        )

    def _apply(self, rows: DataFrame) -> None:
        """Replace the stored rows of every file with a complete delivery in ``rows``."""
        register = self.stores["deliveries"]
        latest = rows.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
        if register.exists():
            known = register.read().withColumnRenamed("landed_at", "known_at")
            latest = latest.join(known, "file_name", "left").where(
                F.col("known_at").isNull() | (F.col("landed_at") >= F.col("known_at"))
            ).select("file_name", "landed_at")
        latest = latest.checkpoint(eager=True)
        if latest.isEmpty():
            return
        current = rows.join(latest, ["file_name", "landed_at"], "left_semi")
        ex = extract(current).checkpointed()
        files = latest.select("file_name")
        samples = latest.select(report_sample_id("file_name").alias("sample_id"))
        self.stores["abundance"].replace(samples, ex.abundance.select(*ABUNDANCE_COLUMNS))
        self.stores["summary"].replace(samples, ex.summary.select(*SUMMARY_COLUMNS))
        self.stores["rank_reads"].replace(samples, profile_taxonomy(ex.abundance).reads.select(*READS_COLUMNS))
        self.stores["alerts"].replace(files, ex.malformed)
        register.replace(files, latest)


def domain_totals(abundance: DataFrame) -> DataFrame:
    """Cohort reads per Domain with the number of samples having it."""
    return abundance.groupBy("Domain").agg(
        F.sum("reads").cast("bigint").alias("reads"),
        F.count_distinct("sample_id").cast("bigint").alias("n_samples"),
    )
