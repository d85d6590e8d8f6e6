"""Language identification by prediction by partial matching.

One context tree of bytes per language is fitted on a bounded sample of labelled
passages. A text belongs to the language whose tree codes its bytes in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks.llm.context_tree import ContextTree, byte_grams
from cladeworks.llm.frames import fold_of, load, passage, pick_by_label
from cladeworks.llm.words import text_bytes, text_slices

ORDER = 3
PASSAGES_PER_LANGUAGE = 1000
PASSAGE_CHARS = 2000
UNKNOWN = "und"
# Texts of the learned languages take two to three bits a byte, a foreign script or random bytes seven or more.
MOST_BITS = 6.5
LEAST_SHARE = 0.5
# A few letters say little about a language, so that many bits of each text are free.
FREE_BITS = 32
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  passages: int = PASSAGES_PER_LANGUAGE) -> dict[str, ContextTree]:
    """A context tree for every language named in ``lang``.

    Reads at most about ``passages`` passages of ``PASSAGE_CHARS`` characters per language.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"),
                       F.col(f"`{lang}`").cast("string").alias("lang"))
    sample = pick_by_label(rows.where("text is not null"), "lang", passages)
    sample = sample.select("lang", passage("text", PASSAGE_CHARS).alias("text")).toPandas()
    trees = {}
    for name, texts in sample.groupby("lang")["text"]:
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        if len(data):
            grams, counts = np.unique(byte_grams(_LOWER[data], offsets, ORDER), return_counts=True)
            trees[name] = ContextTree(grams, counts, ORDER)
    return trees


def _score(batches: Iterator[pa.RecordBatch], trees: dict[str, ContextTree]) -> Iterator[pa.RecordBatch]:
    names = np.array([*trees, UNKNOWN], dtype=object)
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        filled = np.flatnonzero(np.diff(offsets))
        grams, where = np.unique(byte_grams(_LOWER[data], offsets, ORDER), return_inverse=True)
        logs = np.zeros((len(trees), batch.num_rows))
        for row, tree in enumerate(trees.values()):
            if len(filled):
                logs[row, filled] = np.add.reduceat(tree.log10(grams)[where], offsets[filled])
        known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & (len(trees) > 0)
        best = np.where(known, logs.argmax(axis=0) if len(trees) else 0, len(trees))
        share = 1 / np.power(10.0, logs - logs.max(axis=0)).sum(axis=0) if len(trees) else np.zeros(batch.num_rows)
        bits = -(logs.max(axis=0) if len(trees) else np.zeros(batch.num_rows)) / np.log10(2)
        bits = np.maximum(bits - FREE_BITS, 0) / np.maximum(np.diff(offsets), 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(names[best], pa.string()), pa.array(np.where(known, share, 0.0)), pa.array(bits)],
            ["row", "lang_pred", "score", "bits"])


def predict_languages(docs: DataFrame, trees: dict[str, ContextTree], carry: list[str],
                      text: str = "text") -> DataFrame:
    """The ``carry`` columns of every document as ``row``, its language and the share of that language.

    ``score`` is the probability of the language against the other learned ones. A
    text that is null or has no letter, or any text if no language was learned, gets
    ``und`` and 0. Whole texts are read; ties go to the first language by name. ``bits`` is the code length
    of the text in that language beyond the free bits, in bits a byte.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), content.alias("text"),
                       content.rlike(r"\p{L}").alias("has_letter"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, bits double"
    return rows.mapInArrow(lambda batches: _score(batches, trees), schema)


def keep_languages(docs: DataFrame, trees: dict[str, ContextTree], wanted: list[str] | None = None,
                   least_share: float = LEAST_SHARE, most_bits: float = MOST_BITS, lang: str = "lang") -> DataFrame:
    """The documents in one of the ``wanted`` languages, or in any learned one if none are named.

    Texts without a letter, with a language share below ``least_share``, or that take more than ``most_bits`` bits
    a byte even in their best language are dropped. A null ``lang`` becomes the predicted language; other
    columns stay as they are, whatever their names.
    """
    found = predict_languages(docs, trees, docs.columns).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_share) & (F.col("bits") <= most_bits))
    if wanted is not None:
        found = found.where(F.col("lang_pred").isin(wanted))
    return found.select(*[F.coalesce(F.col(f"row.`{c}`"), F.col("lang_pred")).alias(c) if c == lang else F.col(f"row.`{c}`")
                          for c in docs.columns])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    docs = load(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT_FOLD
    trees = fit_languages(docs.where(~held_out))
    return predict_languages(docs, trees, ["doc_id"]).select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
