"""Helpers for DataFrames that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks.session import checkpoint_root

BROADCAST_BYTES = 32 << 20
KEY_OVERHEAD_BYTES = 32


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def saved(frame: DataFrame) -> DataFrame:
    """The frame computed once and kept in the shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """A saved column of keys, marked for broadcast if its measured size allows it.

    The other side of a join, such as whole texts, is then not shuffled. More keys than
    that are joined by a shuffle.
    """
    size = F.sum(F.octet_length(F.col(keys.columns[0]).cast("string")) + KEY_OVERHEAD_BYTES)
    return F.broadcast(keys) if (keys.agg(size).first()[0] or 0) <= BROADCAST_BYTES else keys


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold number of a document, from the CRC-32 of its identifier as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def pick_by_label(rows: DataFrame, label: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of each label, and never more than twice as many in all.

    Rows are picked by a hash of ``doc_id``, so a rerun picks the same ones. Rows without a
    label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_label / n))])
    pick = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    return rows.where(pick < shares[F.col(label)]).limit(2 * per_label * len(counts))


def passage(text: str, length: int, seed: int = 8) -> Column:
    """Up to ``length`` characters of a text, from a place picked by a hash of ``doc_id``."""
    last = F.greatest(F.length(text) - length, F.lit(0))
    start = F.pmod(F.xxhash64("doc_id", F.lit(seed)), last + 1) + 1
    return F.col(text).substr(start.cast("int"), F.lit(length))


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys are adjacent."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip(edges, edges[1:]):
            held.append(batch.slice(start, stop - start))
            if stop < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
