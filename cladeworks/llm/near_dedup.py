"""Near duplicates: a similarity join on word shingles through MinHash bands.

Every distinct text gets one MinHash signature, cut into bands of equal length. The length
is the longest at which a pair at the similarity threshold still agrees in at least one
band with the target probability; it follows from these two numbers, not from the data.
Pairs that agree in a band are then compared exactly on their shingle sets.

Copies of one text are a single node. Subtrees with many texts are compared in
blocks of bounded size, and a block reports counts and one link to a root for each
text, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks.llm.components import component_roots
from cladeworks.llm.frames import broadcast_if_small, load, runs_of, saved
from cladeworks.llm.words import Words, list_column, mix, sequence_hashes, split_words, text_slices

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 12
TREE_DEPTH = 8
TARGET_RECALL = 0.9995
BLOCK_TEXTS = 256


def prefix_depth(threshold: float, trees: int, depth: int, recall: float) -> int:
    """Longest shared prefix at which pairs at ``threshold`` still meet with chance ``recall``."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text and their offsets; a shorter text is one shingle."""
    counts = np.diff(words.first)
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    owner = np.repeat(np.arange(len(counts)), sizes)
    at = words.first[owner] + np.arange(offsets[-1]) - offsets[owner]
    padded = np.concatenate((words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)))
    values = sequence_hashes(padded, SHINGLE_WORDS)[at]
    for row in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        short = words.hashes[words.first[row]:words.first[row + 1]]
        values[offsets[row]] = sequence_hashes(short, len(short))[0]
    return values, offsets


def _text_keys(words: Words) -> np.ndarray:
    """One hash of the whole word sequence of each text; 0 for a text without words."""
    counts = np.diff(words.first)
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
    terms = np.concatenate((mix(words.hashes + mix(place.astype(np.uint64) + np.uint64(1))), [np.uint64(0)]))
    sums = np.add.reduceat(terms, words.first[:-1]) if len(counts) else np.zeros(0, np.uint64)
    return np.where(counts > 0, mix(sums + counts.astype(np.uint64)), np.uint64(0))


def _sign(batches: Iterator[pa.RecordBatch], trees: int, depth: int) -> Iterator[pa.RecordBatch]:
    """MinHash paths: for each text, one hash of the shared prefix in every tree."""
    factors = np.random.default_rng(11).integers(1, 2**63, trees * depth, dtype=np.uint64) | np.uint64(1)
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        values, offsets = _shingles(words)
        filled = np.flatnonzero(np.diff(offsets))
        paths = np.zeros((batch.num_rows, trees), np.uint64)
        for place, factor in enumerate(factors):
            if len(filled):
                hashes = values * factor
                hashes ^= hashes >> np.uint64(32)
                hashes *= factor
                least = np.minimum.reduceat(hashes, offsets[filled])
                tree = place // depth
                paths[filled, tree] = mix(paths[filled, tree] * np.uint64(31) + least + np.uint64(tree))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(_text_keys(words).astype(np.int64)),
             list_column(paths.ravel(), np.arange(batch.num_rows + 1) * trees)], ["doc_id", "text_key", "paths"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        values, offsets = _shingles(words)
        sets = [np.unique(values[a:b]) for a, b in zip(offsets, offsets[1:])]
        ends = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(_text_keys(words).astype(np.int64)), list_column(np.concatenate(sets), ends)],
            ["text_key", "shingles"])


def _link_cell(cell: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact comparison of the texts that meet in one cell of one tree.

    Returns the linked texts, how many documents each is linked to, and the smallest
    text of the linked group. A pair counts in the first tree in which it meets.
    """
    columns = {name: cell.column(name).combine_chunks() for name in ("text_key", "copies", "block", "paths", "shingles")}
    keys, copies, block = (columns[c].to_numpy() for c in ("text_key", "copies", "block"))
    paths = columns["paths"].flatten().to_numpy().reshape(len(keys), -1)
    tree, low, high = (cell.column(c)[0].as_py() for c in ("tree", "block_low", "block_high"))
    offsets = columns["shingles"].offsets.to_numpy()
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    vocabulary, codes = np.unique(columns["shingles"].flatten().to_numpy(), return_inverse=True)
    marked = np.zeros(len(vocabulary), bool)
    links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))
    for one in range(len(keys) - 1):
        rest = slice(one + 1, None)
        open_pair = ~(paths[rest, :tree] == paths[one, :tree]).any(axis=1)
        if low != high:
            open_pair &= block[rest] != block[one]
        if not open_pair.any():
            continue
        marked[codes[offsets[one]:offsets[one + 1]]] = True
        common = np.add.reduceat(marked[codes[offsets[one + 1]:]].astype(np.int64), offsets[one + 1:-1] - offsets[one + 1])
        marked[codes[offsets[one]:offsets[one + 1]]] = False
        similar = open_pair & (common >= threshold * (sizes[one] + sizes[rest] - common) - 1e-9)
        others = np.flatnonzero(similar) + one + 1
        if len(others):
            links[one] += copies[others].sum()
            links[others] += copies[one]
            joined = np.unique(np.concatenate((root[others], [root[one]])))
            root[np.isin(root, joined)] = joined[0]
    least = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(least, root, keys)
    linked = links > 0
    return keys[linked], links[linked], least[root[linked]]


def _link_cells(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for cell in runs_of(batches, "cell"):
        if cell.num_rows > 1:
            columns = _link_cell(cell, threshold)
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_key", "links", "hook"])


def _meeting_texts(texts: DataFrame) -> DataFrame:
    """Texts that share a subtree with another text, once for each block pair they are compared in."""
    places = texts.select("text_key", "copies", "paths", F.posexplode("paths").alias("tree", "path"))
    crowded = places.groupBy("tree", "path").agg(
        F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("text_key")).alias("members")).where("texts > 1")
    # The same texts often meet in several trees; they are compared in the first.
    crowded = crowded.groupBy("texts", "members").agg(F.min(F.struct("tree", "path")).alias("at")).select("at.*", "texts")
    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")
    met = (places.join(crowded, ["tree", "path"])
           .withColumn("blocks", blocks)
           .withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (met.withColumn("block_low", F.least("block", "other")).withColumn("block_high", F.greatest("block", "other"))
            .withColumn("cell", F.xxhash64("tree", "path", "block_low", "block_high"))
            .select("text_key", "copies", "paths", "tree", "block", "block_low", "block_high", "cell"))


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                recall: float = TARGET_RECALL) -> DataFrame:
    """Each document with its group of near duplicates.

    Two documents are linked when the Jaccard similarity of their sets of five-word
    shingles is ``threshold`` or more. ``group_id`` is the smallest identifier that
    can be reached over links and ``n_links`` the number of documents linked directly.
    Words are separated by ASCII white space and compared unchanged. A text of one to
    four words is a single shingle; null and empty texts link to nothing and form
    groups of their own. Repeated rows are linked copies. Rows without an identifier
    take part and get the group's smallest identifier, null if it has none.
    """
    depth = prefix_depth(threshold, TREES, TREE_DEPTH, recall)
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    signed = saved(source.mapInArrow(lambda batches: _sign(batches, TREES, depth),
                                     f"doc_id {id_type}, text_key bigint, paths array<bigint>"))
    texts = signed.where("text_key <> 0").groupBy("text_key").agg(
        F.min("doc_id").alias("low_id"), F.count(F.lit(1)).alias("copies"), F.first("paths").alias("paths"))
    met = saved(_meeting_texts(texts))
    wanted = signed.join(met.select("text_key").distinct(), "text_key", "left_semi")
    wanted = wanted.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    sets = (source.join(wanted, source["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi").select("text")
            .mapInArrow(_shingle_sets, "text_key bigint, shingles array<bigint>").dropDuplicates(["text_key"]))
    cells = met.join(sets, "text_key").repartition("cell").sortWithinPartitions("cell", "text_key")
    linked = saved(cells.mapInArrow(lambda batches: _link_cells(batches, threshold),
                                    "text_key bigint, links bigint, hook bigint"))
    roots = component_roots(linked.select(F.col("text_key").alias("high"), F.col("hook").alias("low")))
    links = linked.groupBy("text_key").agg(F.sum("links").alias("links"))
    nodes = (texts.select("text_key", "low_id", "copies").join(links, "text_key", "left")
             .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
             .withColumn("root", F.coalesce("root", "text_key")))
    groups = nodes.groupBy("root").agg(F.min("low_id").alias("group_id"))
    nodes = nodes.join(groups, "root").select(
        "text_key", "group_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_key").join(nodes, "text_key", "left").select(
        F.col("doc_id").alias(doc_id),
        F.when(F.col("text_key") == 0, F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     threshold: float = THRESHOLD) -> DataFrame:
    """The documents without near duplicates of a document with a smaller identifier in their group.

    Identifiers should be unique: rows that share one stay or go together.
    """
    groups = near_groups(docs, doc_id, text, threshold)
    dropped = saved(groups.where(F.col(doc_id) > F.col("group_id")).select(F.col(doc_id).alias("_dropped")).distinct())
    return docs.join(broadcast_if_small(dropped), docs[doc_id] == dropped["_dropped"], "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of similar documents for every document."""
    return near_groups(load(spark, folder, "documents"))
