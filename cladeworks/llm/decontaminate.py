"""Benchmark decontamination: which document words repeat a passage of a benchmark item.

A prefix-filtered join for full containment. Every item is cut into windows of ten
consecutive words. All words of a window must occur, so its rarest word in the corpus is
the only prefix a document has to share. Each occurrence of that word fixes the place
where the window would lie; it must lie inside the document and agree word by word.

Items are matched in blocks of bounded size, each against all documents, so that what is
sent to the tasks stays bounded for any number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks.llm.frames import load, saved
from cladeworks.llm.words import PUNCTUATION, Words, list_column, owners, split_words, text_slices

WINDOW_WORDS = 10
BLOCK_WORDS = 1_000_000
PROBE_ROWS = 1_000_000


class Windows(NamedTuple):
    """Item windows ordered by their rarest word."""

    anchors: np.ndarray
    shifts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    items: np.ndarray


def _words(column: pa.Array) -> Words:
    return split_words(column, PUNCTUATION, fold_case=True)


def _item_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, size and item row of every distinct window of the items."""
    words = _words(texts)
    rows, sizes, owner = [], [], []
    for item, (first, last) in enumerate(zip(words.first, words.first[1:])):
        size = min(WINDOW_WORDS, last - first)
        for start in range(first, last - size + 1 if size else first):
            rows.append(np.pad(words.hashes[start:start + size], (0, WINDOW_WORDS - size)))
            sizes.append(size)
            owner.append(item)
    return np.array(rows, np.uint64).reshape(-1, WINDOW_WORDS), np.array(sizes, int), np.array(owner, int)


def _count_words(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(wanted), np.int64)
    for batch in text_slices(batches):
        hashes = _words(batch.column("text")).hashes
        at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
        total += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "n"])


def _order_by_rarity(docs: DataFrame, texts: pa.Array) -> Windows:
    """The windows that can occur in the documents, with their rarest word as anchor."""
    windows, sizes, items = _item_windows(texts)
    inside = np.arange(WINDOW_WORDS) < sizes[:, None]
    wanted = np.unique(windows[inside])
    counts = np.zeros(len(wanted), np.int64)
    if len(wanted):
        found = (docs.select("text").mapInArrow(lambda batches: _count_words(batches, wanted), "place bigint, n bigint")
                 .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
        counts[found["place"]] = found["n"]
    rarity = np.where(inside, counts[np.searchsorted(wanted, windows).clip(max=len(wanted) - 1)] if len(wanted) else 0,
                      np.iinfo(np.int64).max)
    shifts = rarity.argmin(axis=1) if len(windows) else np.zeros(0, int)
    possible = np.flatnonzero(rarity.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
    anchors = windows[possible, shifts[possible]]
    order = np.argsort(anchors, kind="stable")
    keep = possible[order]
    return Windows(anchors[order], shifts[keep], sizes[keep], windows[keep], items[keep])


def _probe(words: Words, block: Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Window and first word of every occurrence of a window in a slice of documents."""
    if not len(block.anchors) or not len(words.hashes):
        return
    left = np.searchsorted(block.anchors, words.hashes)
    hits = np.flatnonzero(block.anchors[np.minimum(left, len(block.anchors) - 1)] == words.hashes)
    left = left[hits]
    fan = np.searchsorted(block.anchors, words.hashes[hits], side="right") - left
    doc = owners(words.first)[hits]
    parts = np.cumsum(fan) // PROBE_ROWS
    for part in np.unique(parts):
        rows = np.flatnonzero(parts == part)
        source = np.repeat(rows, fan[rows])
        window = left[source] + np.arange(len(source)) - np.repeat(np.cumsum(fan[rows]) - fan[rows], fan[rows])
        start = hits[source] - block.shifts[window]
        fits = (start >= words.first[doc[source]]) & (start + block.sizes[window] <= words.first[doc[source] + 1])
        window, start = window[fits], start[fits]
        for place in range(WINDOW_WORDS):
            beyond = place >= block.sizes[window]
            same = beyond | (words.hashes[np.where(beyond, 0, start + place)] == block.words[window, place])
            window, start = window[same], start[same]
        yield window, start


def _match(batches: Iterator[pa.RecordBatch], block: Windows) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = _words(batch.column("text"))
        doc = owners(words.first)
        hit, pairs = np.zeros(len(words.hashes), bool), [np.zeros((0, 2), np.int64)]
        for window, start in _probe(words, block):
            for place in range(WINDOW_WORDS):
                hit[start[place < block.sizes[window]] + place] = True
            pairs.append(np.unique(np.column_stack((doc[start], block.items[window])), axis=0))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        places = np.flatnonzero(hit)
        rows = np.arange(batch.num_rows + 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("text_key"), pa.array(np.diff(words.first)),
             list_column(places - words.first[doc[places]], np.searchsorted(doc[places], rows)),
             list_column(pairs[:, 1], np.searchsorted(pairs[:, 0], rows))],
            ["row", "text_key", "n_words", "hit_words", "items"])


def find_passages(docs: DataFrame, items: DataFrame, carry: list[str], text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``carry`` columns of every document as ``row``, with the item passages in its text.

    ``n_words`` counts the words of the document, ``hit_words`` lists the positions of
    words inside an occurrence of an item window and ``item_ids`` the items they come
    from. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z read
    as a-z. An item of fewer than ten words is one window; null and empty texts have no
    words, so such items match nothing. Repeated rows are reported alike.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), content.alias("text"),
                         F.xxhash64(content).alias("text_key"))
    item_rows = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    id_type = item_rows.schema["item_id"].dataType.simpleString()
    size = F.length("text")
    total = item_rows.agg(F.sum(size)).first()[0] or 0
    blocks = max(1, -(-total // (6 * block_words)))
    schema = (f"row {source.schema['row'].dataType.simpleString()}, text_key bigint, n_words bigint, "
              "hit_words array<bigint>, items array<bigint>")
    found = []
    for number in range(blocks):
        block = item_rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        ids = F.array(*[F.lit(i).cast(id_type) for i in block["item_id"].to_pylist()]).cast(f"array<{id_type}>")
        windows = _order_by_rarity(source, block["text"].combine_chunks())
        matched = source.mapInArrow(lambda batches, windows=windows: _match(batches, windows), schema)
        found.append((matched, ids))
    named = [m.withColumn("item_ids", F.array_distinct(F.transform("items", lambda i: F.get(ids, i.cast("int")))))
             .drop("items") for m, ids in found]
    result = named[0]
    if len(named) > 1:
        more = saved(named[1].where("size(hit_words) > 0"))
        for other in named[2:]:
            more = more.union(saved(other.where("size(hit_words) > 0")))
        more = more.dropDuplicates(["text_key", "item_ids", "hit_words"]).groupBy("text_key").agg(
            F.flatten(F.collect_list("hit_words")).alias("more_words"),
            F.flatten(F.collect_list("item_ids")).alias("more_ids"))
        none = F.array()
        result = result.join(more, "text_key", "left").select(
            "row", "n_words",
            F.array_distinct(F.concat("hit_words", F.coalesce("more_words", none))).alias("hit_words"),
            F.array_distinct(F.concat("item_ids", F.coalesce("more_ids", none))).alias("item_ids"))
    return result.select("row", "n_words", "hit_words", "item_ids")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that repeat no passage of a benchmark item."""
    return find_passages(docs, items, docs.columns).where("size(hit_words) = 0").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that come from benchmark items, and how many items they come from."""
    found = find_passages(load(spark, folder, "documents"), load(spark, folder, "benchmark"), ["doc_id"])
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "row.doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
