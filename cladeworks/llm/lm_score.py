"""Language-model scores by prediction by partial matching.

A text is predicted byte by byte, each in all contexts of up to five bytes before it, blended
by their escape estimates. Contexts run over the whole text and across the borders of words,
so the order of the words counts. The end of a text is a symbol of its own.

The context tree grows with the corpus and is never held in one place. Byte grams are coded
in parts that share their last two context bytes, and groups of documents fetch the codes of
their different grams, together with the counts of their words for the base score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks.llm.context_tree import BlendedTree, byte_grams
from cladeworks.llm.frames import fold_of, load, saved
from cladeworks.llm.words import BASE, SPACES, owners, split_words, text_bytes, text_slices

ORDER = 5
GROUP_BYTES = 16 << 20
HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2

END_BYTE = 0x0A
# Sets the keys of words apart from those of byte grams; as signed numbers they are negative.
WORD = np.uint64(1 << 63)
# The end of a text, as a word that no text can contain.
END_KEY = WORD

_READ = np.arange(256, dtype=np.uint8)
_READ[ord("A"):ord("Z") + 1] += 32
_READ[SPACES] = 0x20


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Grams of all bytes and the offset of each text: words, one space between them, and the end."""
    end, nothing = (pa.scalar(value, pa.large_string()) for value in ("\n", ""))
    data, offsets = text_bytes(pc.binary_join_element_wise(texts.cast(pa.large_string()), end, nothing))
    inside = ~SPACES[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    places = np.append(0, np.cumsum(kept))[offsets]
    kept[offsets[1:][np.diff(places) == 0] - 1] = True
    places = np.append(0, np.cumsum(kept))[offsets]
    data = _READ[data[kept]]
    data[places[1:] - 1] = END_BYTE
    return byte_grams(data, places, ORDER), places


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and of the ends of the texts, and the text that each belongs to."""
    words = split_words(texts, fold_case=True)
    return (np.append(words.hashes | WORD, np.full(len(texts), END_KEY)),
            np.append(owners(words.first), np.arange(len(texts))))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and how often each occurs; faster than numpy's unique."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.diff(np.append(first, len(keys)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different grams and words of each slice, with how often training texts use them."""
    for batch in text_slices(batches):
        for train in (True, False):
            texts = batch.column("text").filter(pc.equal(batch.column("train"), train))
            for found in (_grams(texts)[0], _words(texts)[0]) if len(texts) else ():
                keys, n = _distinct(found)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n * train)], ["key", "n"])


def _code_grams(batches: Iterator[pa.RecordBatch], pairs: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    parts = [(b.column("key").to_numpy().astype(np.uint64), b.column("n").to_numpy()) for b in batches if b.num_rows]
    if parts:
        grams, counts = (np.concatenate(column) for column in zip(*parts))
        seen = counts > 0
        tree = BlendedTree(grams[seen], counts[seen].astype(float), ORDER, pairs)
        yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(tree.log10(grams))],
                                         ["key", "value"])


def _group_keys(docs: pa.Table) -> pa.Table:
    """The different grams and words of a group of documents."""
    found = [_distinct(f(batch.column("text"))[0])[0] for batch in text_slices(docs.to_batches()) for f in (_grams, _words)]
    keys = _distinct(np.concatenate(found))[0].view(np.int64)
    return pa.table({"part": np.full(len(keys), docs.column("part")[0].as_py()), "key": keys})


def _lookup(table: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the table's value for each key; every key has a row."""
    known = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, values = known[order], table.column("value").to_numpy()[order]
    shift = np.uint64(64 - (4 * len(known)).bit_length())
    slots = np.zeros(1 << 64 - int(shift), np.int32)
    slots[known * BASE >> shift] = np.arange(len(known))

    def find(keys: np.ndarray) -> np.ndarray:
        # Most keys are alone in their slot; the others are searched for.
        at = slots[keys * BASE >> shift]
        other = np.flatnonzero(known[at] != keys)
        at[other] = np.searchsorted(known, keys[other])
        return values[at]

    return find


def _score_group(docs: pa.Table, values: pa.Table, tokens: int, different: int) -> pa.Table:
    """Scores of a group of documents; training texts have ``tokens`` words, ``different`` ones of them."""
    found, value = [], _lookup(values)
    for batch in text_slices(docs.to_batches()):
        grams, offsets = _grams(batch.column("text"))
        words, doc = _words(batch.column("text"))
        n, size = value(words), batch.num_rows
        n_tokens = np.bincount(doc, minlength=size)
        found.append(pa.table({
            "doc_id": batch.column("doc_id"), "train": batch.column("train"), "n_tokens": n_tokens,
            "n_known": np.bincount(doc[n > 0], minlength=size),
            "base_score": np.bincount(doc, np.log10(n + 1), size) - n_tokens * np.log10(tokens + different + 1),
            "score": np.add.reduceat(value(grams), offsets[:-1])}))
    return pa.concat_tables(found)


def score_texts(docs: DataFrame, train: str = "train", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from the rows with ``train`` set.

    Tokens are the words between ASCII white space, with A-Z read as a-z, and one end of
    the text; the model reads them with one space between words. Returns the identifier, the
    ``train`` flag, ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (unigrams with add-one smoothing) and ``score`` (the
    model). Null and empty texts are the end alone. Repeated rows are learned and scored each
    time; an empty table gives an empty result.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                         F.coalesce(F.col(f"`{train}`"), F.lit(False)).alias("train"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = F.lit(1 + size // GROUP_BYTES)

    counts = saved(source.select("text", "train").mapInArrow(_count, "key bigint, n bigint")
                   .groupBy("key").agg(F.sum("n").alias("n")))
    grams, words = counts.where("key >= 0"), counts.where("key < 0")
    tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    # At most 65,536 pairs of bytes, each with the number of different bytes before it.
    triples = grams.where("n > 0").select(F.col("key").bitwiseAND(0xFFFFFF).alias("triple")).distinct()
    pairs = triples.groupBy(F.col("triple").bitwiseAND(0xFFFF).alias("pair")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    pairs = pairs["pair"].to_numpy().astype(np.uint64), pairs["n"].to_numpy().astype(float)
    family = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    values = grams.repartition(family).mapInArrow(lambda batches: _code_grams(batches, pairs), "key bigint, value double")
    values = values.unionByName(words.select("key", F.col("n").cast("double").alias("value")))

    source = source.withColumn("part", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), groups))
    fetched = source.groupBy("part").applyInArrow(_group_keys, "part bigint, key bigint").join(values, "key")
    scored = source.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(
        lambda docs, values: _score_group(docs, values, tokens, different),
        f"doc_id {id_type}, train boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("doc_id").alias(doc_id), F.col("train").alias(train), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    docs = load(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT_FOLD
    scored = score_texts(docs.select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
