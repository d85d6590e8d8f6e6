"""Repeated passages: removal of word sequences that occur earlier in the corpus.

The passages form a de Bruijn graph whose edges are windows of twenty words. Edges are
grouped into short paths that share their smallest six-word gram, so equal stretches of
text are cut into equal paths wherever they occur. A path whose every occurrence reads the
same has no branch: it is settled as a whole by its first occurrence. Only where paths
branch, at the ends of copied passages and around edits, are single edges compared, on the
source texts. Everything earlier than an occurrence is judged on the input texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks.llm.frames import load, saved
from cladeworks.llm.words import Words, owners, sequence_hashes, split_words, text_slices

WINDOW_WORDS = 20
GRAM_WORDS = 6


def _windows(words: Words) -> np.ndarray:
    """Positions of the words at which a whole window starts."""
    ends = words.first[1:][owners(words.first)]
    return np.flatnonzero(np.arange(len(words.hashes)) + WINDOW_WORDS <= ends)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of consecutive windows with their smallest gram at one place."""
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        starts = _windows(words)
        if not len(starts):
            continue
        grams = sequence_hashes(words.hashes, GRAM_WORDS)
        least, place = grams[starts], starts.copy()
        for shift in range(1, WINDOW_WORDS - GRAM_WORDS + 1):
            other = grams[starts + shift]
            lower = other < least
            least[lower] = other[lower]
            place[lower] = starts[lower] + shift
        opens = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1))))
        edges = sequence_hashes(words.hashes, WINDOW_WORDS)[starts]
        doc = owners(words.first)[starts[opens]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(least[opens].astype(np.int64)), pa.array(np.add.reduceat(edges, opens).astype(np.int64)),
             batch.column("doc_id").take(pa.array(doc)), batch.column("tag").take(pa.array(doc)),
             pa.array((starts[opens] - words.first[doc]).astype(np.int32)),
             pa.array(np.diff(np.append(opens, len(starts))).astype(np.int32))],
            ["anchor", "path", "doc_id", "tag", "start", "edges"])


def _branch_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the single windows of the branching paths of each document."""
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        spans = batch.column("spans")
        if not len(spans.flatten()):
            continue
        doc = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
        parts = spans.flatten()
        start, count = parts.field("start").to_numpy(), parts.field("edges").to_numpy()
        doc = np.repeat(doc, count)
        within = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        start = np.repeat(start, count) + within
        edges = sequence_hashes(words.hashes, WINDOW_WORDS)[words.first[doc] + start]
        yield pa.RecordBatch.from_arrays(
            [pa.array(edges.astype(np.int64)), batch.column("doc_id").take(pa.array(doc)),
             batch.column("tag").take(pa.array(doc)), pa.array(start.astype(np.int32))],
            ["edge", "doc_id", "tag", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its repeated windows."""
    for batch in text_slices(batches):
        texts, total, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = text.as_buffer().to_pybytes().split()
            total.append(len(words))
            if spans.is_valid:
                keep = np.ones(len(words), bool)
                for span in spans.as_py():
                    keep[span["start"]:span["start"] + span["edges"] + WINDOW_WORDS - 1] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            removed.append(total[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
             pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once."""
    return rows.join(rows.groupBy(key).count().where("count > 1").select(key), key)


def _first_places(rows: DataFrame, key: str, *more: Column) -> DataFrame:
    return rows.groupBy(key).agg(F.min(F.struct("doc_id", "start")).alias("first"), *more)


def _with_spans(source: DataFrame, spans: DataFrame) -> DataFrame:
    """Documents with the list of their spans; null where there are none."""
    spans = spans.groupBy(F.col("doc_id").alias("span_id"), F.col("tag").alias("span_tag")).agg(
        F.collect_list(F.struct("start", "edges")).alias("spans"))
    return source.join(spans, source["doc_id"].eqNullSafe(spans["span_id"]) & (F.col("tag") == F.col("span_tag")),
                       "left").select("doc_id", "tag", "text", "spans")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words of windows that also start earlier.

    A window is twenty consecutive words of one document, separated by ASCII white space
    and compared unchanged. Earlier means a smaller identifier, or an earlier start in the
    same document. Returns the identifier, the kept words joined by one space as ``text``,
    ``n_words`` and ``n_removed``. Null and empty texts have no words. Null identifiers
    count as the smallest. Repeated rows with one identifier stand at the same place, so
    neither is earlier than the other.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.pmod(F.xxhash64(content), F.lit(65536)).cast("int").alias("tag"),
                         content.alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    paths = source.mapInArrow(_paths, f"anchor bigint, path bigint, doc_id {id_type}, tag int, start int, edges int")
    shared = saved(_repeated(paths, "anchor"))
    met = _first_places(shared, "anchor", (F.min("path") != F.max("path")).alias("branches"))
    repeated = shared.join(met, "anchor").where(F.col("branches") | (F.struct("doc_id", "start") != F.col("first")))
    branches = _with_spans(source, repeated.where("branches"))
    edges = branches.mapInArrow(_branch_edges, f"edge bigint, doc_id {id_type}, tag int, start int")
    later = edges.join(_first_places(edges, "edge"), "edge").where(F.struct("doc_id", "start") != F.col("first"))
    cuts = repeated.where("not branches").select("doc_id", "tag", "start", "edges").union(
        later.select("doc_id", "tag", "start", F.lit(1)))
    cut = _with_spans(source, cuts).mapInArrow(_cut, f"doc_id {id_type}, text string, n_words bigint, n_removed bigint")
    return cut.withColumnRenamed("doc_id", doc_id)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size, removed words and digest of the kept text of every document."""
    cut = remove_repeats(load(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
