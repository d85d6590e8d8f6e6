"""Toxicity of texts from compression distances.

Two zstandard dictionaries are built from labelled passages: both hold the frequent words
of ordinary text, and one also the text that is typical of toxic passages. Every word is a
window that is compressed with both. A window is marked if the toxic dictionary saves a
large enough part of it, and the number of marked windows is turned into a probability.
Both thresholds are calibrated on passages that had no part in the dictionaries they are
scored with: each half of the passages is scored with dictionaries of the other half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks.llm.frames import fold_of, load, passage, pick_by_label
from cladeworks.llm.words import owners, split_words, text_slices

PASSAGES_PER_LABEL = 2500
PASSAGE_CHARS = 4000
COMMON_WORDS = 3000
# A typical word stands in three toxic passages or more, and in a far larger share of them than of ordinary ones.
TYPICAL_PASSAGES = 3
TYPICAL_RATIO = 30
DISTANCES = np.array([0.3, 0.36, 0.42, 0.48, 0.54])
MOST_MARKS = 4
TOXIC_SCORE = 0.7
HELD_OUT_FOLDS, HELD_OUT_FOLD = 3, 1
MEMO_WORDS = 500_000

# Follows each window and stands in both dictionaries, so that short windows are compressed at all.
TRAILER = bytes(range(1, 9)) + bytes(range(14, 32))


class ToxicityModel(NamedTuple):
    """The two dictionaries, the saved part that marks a window, and the probability for each number of marked windows."""

    ordinary: bytes
    toxic: bytes
    distance: float = 0.0
    chances: tuple[float, ...] = ()


class _Distance:
    """Share of a window that the toxic dictionary saves over the ordinary one."""

    def __init__(self, model: ToxicityModel):
        settings = zstandard.ZstdCompressionParameters(
            window_log=16, chain_log=13, hash_log=13, search_log=5, min_match=4, target_length=16,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)
        self.compressors = []
        for content in (model.ordinary, model.toxic):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        self.known: dict[int, float] = {}

    def of(self, key: int, word: bytes) -> float:
        if key not in self.known:
            if len(self.known) >= MEMO_WORDS:
                self.known.clear()
            window = b" " + word.lower() + b" " + TRAILER
            ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
            self.known[key] = (ordinary - toxic) / (len(word) + 2)
        return self.known[key]


def _count_marks(texts: pa.Array, distance: _Distance, least: np.ndarray) -> np.ndarray:
    """Number of different words in each text (columns) that save each of the parts ``least`` (rows)."""
    words = split_words(texts, fold_case=True)
    keys, first, where = np.unique(words.hashes, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    saved = np.array([distance.of(k, data[a:b]) for k, a, b in zip(
        keys.tolist(), words.begin[first].tolist(), words.end[first].tolist())], float)
    found = np.flatnonzero(saved[where] >= least.min()) if len(keys) else np.zeros(0, int)
    pairs = np.unique(np.column_stack((owners(words.first)[found], where[found])), axis=0)
    return np.array([np.bincount(pairs[saved[pairs[:, 1]] >= part, 0], minlength=len(texts)) for part in least])


def _train(ordinary: list[str], toxic: list[str]) -> ToxicityModel:
    """Dictionaries of the frequent words of ordinary passages, and of these and what is typical of toxic ones."""
    usual, hostile = (Counter(w for t in texts for w in set(t.encode().lower().split())) for texts in (ordinary, toxic))
    common = [w for w, _ in usual.most_common(COMMON_WORDS)][::-1]
    typical = [w for w, n in sorted(hostile.items(), key=lambda item: (item[1], item[0])) if n >= TYPICAL_PASSAGES
               and n * len(ordinary) > TYPICAL_RATIO * (usual[w] + 0.5) * len(toxic)]
    core = b" " + b" ".join(common) + b" "
    return ToxicityModel(core + b"\0" + TRAILER, core + b" ".join(typical) + b" \0" + TRAILER)


def fit_toxicity(docs: DataFrame, labels: DataFrame, passages: int = PASSAGES_PER_LABEL) -> ToxicityModel | None:
    """A model from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic`` 0 or 1).

    Reads about ``passages`` passages of ``PASSAGE_CHARS`` characters per label at most.
    Without toxic or without ordinary texts there is nothing to learn and no model.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    # The picked labels are at most four times ``passages`` identifiers.
    texts = docs.select("doc_id", "text").where("text is not null")
    picked = texts.join(F.broadcast(pick_by_label(labels, "toxic", passages)), "doc_id")
    sample = picked.select("doc_id", "toxic", passage("text", PASSAGE_CHARS).alias("text")).toPandas()
    sample = sample.sort_values("doc_id").drop_duplicates("text")
    if sample["toxic"].nunique() < 2:
        return None
    texts = [sample["text"][sample["toxic"] == label].tolist() for label in (0, 1)]
    marks: list[list[np.ndarray]] = [[], []]
    for half in (0, 1):
        # A single passage of a label is in both halves.
        distance = _Distance(_train(*(t[half::2] or t for t in texts)))
        for label in (0, 1):
            marks[label].append(_count_marks(pa.array(texts[label][1 - half::2], pa.string()), distance, DISTANCES))
    best, chances = -np.inf, np.zeros(MOST_MARKS + 1)
    for row in range(len(DISTANCES)):
        seen = [np.bincount(np.concatenate([m[row] for m in marks[label]]).clip(max=MOST_MARKS), minlength=MOST_MARKS + 1)
                for label in (0, 1)]
        shares = [sizes[label] * (n + 0.5 / (MOST_MARKS + 1)) / (n.sum() + 0.5) for label, n in enumerate(seen)]
        chance = np.maximum.accumulate(shares[1] / (shares[0] + shares[1]))
        fit = (seen[0] * np.log(1 - chance)).sum() + (seen[1] * np.log(chance)).sum()
        if fit > best:
            best, distance, chances = fit, float(DISTANCES[row]), chance
    return _train(*texts)._replace(distance=distance, chances=tuple(chances.tolist()))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    distance, chances = _Distance(model), np.array(model.chances)
    for batch in text_slices(batches):
        marks, = _count_marks(batch.column("text"), distance, np.array([model.distance]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(marks), pa.array(chances[marks.clip(max=MOST_MARKS)])],
            ["doc_id", "marked_words", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Identifier, ``marked_words`` and ``score`` (probability of being toxic) of every document.

    Whole texts are read. Null and empty texts have no marked words and get the score of
    such texts. Without a model every score is 0.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    if model is None:
        return rows.select(F.col("doc_id").alias(doc_id), F.lit(0).cast("long").alias("marked_words"),
                           F.lit(0.0).alias("score"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, marked_words bigint, score double"
    return rows.mapInArrow(lambda batches: _score(batches, model), schema).withColumnRenamed("doc_id", doc_id)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = load(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT_FOLD
    labels = load(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "marked_words")
