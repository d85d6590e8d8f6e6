"""Exact duplicates by sorting documents on their content.

Sampled splitters range-partition the normalised texts, each range is sorted, and
neighbours are compared in full. The sort key is a short head of the text, its
SHA-256 and the identifier: equal texts are adjacent, splitters stay small however
long the texts are, and a group of copies of any size spreads over several ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cladeworks.llm.frames import load, saved

HEAD_CHARS = 16


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbouring texts of one sorted range."""
    part, run, previous = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("content")
        opens = np.ones(len(texts), bool)
        opens[0] = previous is None or texts[0].as_py() != previous
        opens[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(opens)
        run, previous = int(runs[-1]), texts[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("digest"),
             pa.array(np.full(len(runs), part), pa.int64()), pa.array(runs, pa.int64()), pa.array(opens)],
            ["row", "digest", "part", "run", "opens"])


def content_runs(docs: DataFrame, doc_id: str, text: str, carry: list[str]) -> DataFrame:
    """Documents in content order: the ``carry`` columns as ``row``, with the run they fall in.

    ``opens`` marks the first row of a run. A group of copies that crosses the edge
    of a range has one run in each range.
    """
    content = normalised(F.col("row")[text])
    order = [F.col("head"), F.col("digest"), F.col("row")[doc_id].asc_nulls_last()]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"))
    rows = rows.select("row", F.substring(content, 1, HEAD_CHARS).alias("head"), F.sha2(content, 256).alias("digest"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.select("row", "digest", content.alias("content"))
    if carry == [doc_id, text]:
        ordered = ordered.withColumn("row", F.col("row").dropFields(text))
    schema = T.StructType([ordered.schema["row"], T.StructField("digest", T.StringType()),
                           T.StructField("part", T.LongType()), T.StructField("run", T.LongType()),
                           T.StructField("opens", T.BooleanType())])
    return ordered.mapInArrow(_number_runs, schema)


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with the group of equal texts it belongs to.

    Returns one row per input row: the identifier, ``keep_id`` (smallest identifier
    of the group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    Of repeated rows with one identifier a single row is kept. Null identifiers sort
    last, so such a row is kept only if no copy has an identifier. An empty table
    gives an empty result; other columns are ignored.
    """
    runs = saved(content_runs(docs, doc_id, text, [doc_id, text])
                 .select(F.col("row")[doc_id].alias("doc_id"), "digest", "part", "run", "opens"))
    pieces = runs.groupBy("part", "run").agg(
        F.first("digest").alias("digest"), F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("rows"))
    groups = pieces.groupBy("digest").agg(
        F.min("low").alias("keep_id"), F.sum("rows").alias("group_size"), F.min("part").alias("opening"))
    pieces = pieces.join(groups, "digest").select("part", "run", "keep_id", "group_size", "opening")
    return runs.join(pieces, ["part", "run"]).select(
        F.col("doc_id").alias(doc_id), "keep_id", "group_size",
        (F.col("opens") & (F.col("part") == F.col("opening"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all its columns unchanged."""
    firsts = saved(content_runs(docs, doc_id, text, docs.columns).where("opens"))
    # Only the first run of a range can go on from an earlier range.
    edges = firsts.where("run = 0").select("digest", "part")
    earlier = firsts.select("digest", F.col("part").alias("earlier"))
    going_on = edges.join(earlier, "digest").where("earlier < part").select("part", "digest").distinct()
    return firsts.join(going_on, ["part", "digest"], "left_anti").select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical documents, and which document of each group to keep."""
    return copy_groups(load(spark, folder, "documents"))
