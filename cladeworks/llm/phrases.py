"""Frequent phrases whose words belong together.

Documents are cut into shards of a few megabytes. Each shard gets an FM-index over word ids:
suffixes sorted by their first words, and the word before each suffix. An interval of suffixes
stands for a phrase; extending all intervals to the left at once gives the phrases that are one
word longer, and the interval of a phrase without its last word encloses its own. Counts are
added up across shards.

A phrase is only as frequent as its parts. Words are counted first, then pairs of frequent
words, then longer phrases whose pairs are all frequent. The frequent parts reach the shards as
a bitmap of fixed size over hashes: a chance hit only costs time, as every count is checked at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cladeworks.llm.frames import load, saved
from cladeworks.llm.words import mix, owners, split_words, text_slices

SHARD_SLICES = 6
LONGEST = 4
LEAST_COUNT = 30
ABSORBING_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"
FILTER_BITS = 1 << 27
SALTS = 16
BASE = np.uint64(0x9E3779B97F4A7C15)

BREAKS = np.isin(np.arange(256), [*map(ord, ".,;:!?"), *range(0x0A, 0x0E)])
SEPARATORS = BREAKS | np.isin(np.arange(256), [0x20, 0x09])


class Shard(NamedTuple):
    """Words of some texts as numbers from 1 on, with a 0 between pieces and for each word that is left out."""

    numbers: np.ndarray
    keys: np.ndarray
    languages: pa.Array
    words: pa.Array
    sizes: pa.Table


class PhraseIntervals(NamedTuple):
    """The distinct phrases of one length: a place in the shard where each starts, and its count."""

    start: np.ndarray
    count: np.ndarray


def _passes(keys: np.ndarray, bitmap: np.ndarray | None) -> np.ndarray:
    """Whether the bitmap holds each key; without a bitmap, all pass."""
    if bitmap is None:
        return np.ones(len(keys), bool)
    bits = keys % np.uint64(FILTER_BITS)
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _read_slice(batch: pa.RecordBatch, frequent: np.ndarray | None) -> Shard:
    """The words of a slice; a word of another language is another word."""
    words = split_words(batch.column("text"), SEPARATORS, fold_case=True)
    languages = batch.column("lang").dictionary_encode()
    codes = np.array([hash_of(name) for name in languages.dictionary.to_pylist()], np.uint64)
    owner = owners(words.first)
    language = languages.indices.to_numpy()[owner]
    keys = mix(words.hashes * BASE + codes[language]) if len(owner) else words.hashes
    distinct, first, ids = np.unique(keys, return_index=True, return_inverse=True)
    used = _passes(distinct, frequent)
    piece = np.cumsum(BREAKS[words.data])[words.begin] if len(words.data) else words.begin
    # A place for the gap before each piece and each text, and one at the end.
    starts = np.ones(len(ids), bool)
    starts[1:] = (piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1])
    numbers = np.zeros(len(ids) + int(starts.sum()) + 1, np.int64)
    numbers[np.arange(len(ids)) + np.cumsum(starts)] = (np.cumsum(used) * used)[ids]
    text, first = words.data.tobytes(), first[used]
    names = [text[a:b] for a, b in zip(words.begin[first].tolist(), words.end[first].tolist())]
    sizes = pa.RecordBatch.from_arrays(
        [languages.dictionary, pa.array(np.bincount(language, minlength=len(codes)))], ["lang", "n"])
    return Shard(numbers, distinct[used], languages.dictionary.take(pa.array(language[first])), pa.array(names, pa.binary()), sizes)


def _shards(batches: Iterator[pa.RecordBatch], frequent: np.ndarray | None = None) -> Iterator[Shard]:
    """The texts in shards of ``SHARD_SLICES`` slices."""
    slices = (_read_slice(batch, frequent) for batch in text_slices(batches))
    while held := list(islice(slices, SHARD_SLICES)):
        keys, first, ids = np.unique(np.concatenate([s.keys for s in held]), return_index=True, return_inverse=True)
        own = np.split(ids + 1, np.cumsum([len(s.keys) for s in held]))
        numbers = np.concatenate([np.append(0, numbers)[s.numbers] for s, numbers in zip(held, own)])
        names = pa.concat_arrays([s.words for s in held]).take(pa.array(first))
        yield Shard(numbers, np.append(np.uint64(0), keys), pa.concat_arrays([s.languages for s in held]).take(pa.array(first)),
                    pa.array([name.lower() for name in names.to_pylist()], pa.binary()).cast(pa.string()),
                    pa.Table.from_batches([s.sizes for s in held]))


def hash_of(name: str) -> int:
    """A number for a language that is the same in every task."""
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


def _phrase_keys(shard: Shard, starts: np.ndarray, size: int) -> np.ndarray:
    total = shard.keys[shard.numbers[starts]]
    for step in range(1, size):
        total = mix(total * BASE + shard.keys[shard.numbers[starts + step]])
    return total


def enumerate_phrases(shard: Shard, longest: int, pairs: np.ndarray | None = None) -> Iterator[PhraseIntervals]:
    """The distinct phrases of one word, two words and so on, up to ``longest`` words.

    With ``pairs``, only phrases whose pairs of neighbouring words all pass that bitmap.
    """
    ids = shard.numbers
    size, base = len(ids), int(ids.max(initial=0)) + 1
    ahead = np.concatenate((ids, np.zeros(longest, np.int64)))
    order = ids * base + ahead[1:size + 1]
    if longest > 2:
        ranks = np.unique(order, return_inverse=True)[1]
        order = ranks * (int(ranks.max(initial=0)) + 1) + np.concatenate((ranks[2:], np.zeros(min(2, size), np.int64)))
    suffixes = np.argsort(order, kind="stable")
    before = ids[suffixes - 1]
    # Suffixes by the word before them, then in their own order: each run of equal words is the interval
    # of all suffixes that start with this word, so one extension to the left moves every interval there.
    extended = np.argsort(before, kind="stable")
    leading = before[extended]
    interval, valid = np.zeros(size, np.int64), np.ones(size, bool)
    for length in range(1, longest + 1):
        inner = interval[extended]
        edge = np.ones(size, bool)
        edge[1:] = (leading[1:] != leading[:-1]) | (inner[1:] != inner[:-1])
        valid = valid[extended] & valid & (leading > 0)
        heads = np.flatnonzero(edge)
        counts = np.diff(np.append(heads, size))
        kept = valid[heads]
        if length == 2 and pairs is not None:
            kept[kept] = _passes(_phrase_keys(shard, suffixes[heads[kept]], 2), pairs)
            valid = np.repeat(kept, counts)
        interval = np.cumsum(edge)
        yield PhraseIntervals(suffixes[heads[kept]], counts[kept])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        counts = np.bincount(shard.numbers, minlength=len(shard.keys))[1:]
        yield pa.RecordBatch.from_arrays([pa.array(shard.keys[1:].view(np.int64)), pa.array(counts)], ["word", "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch], words) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches, np.frombuffer(words.value, np.uint8)):
        starts = np.flatnonzero((shard.numbers[:-1] > 0) & (shard.numbers[1:] > 0))
        keys, counts = np.unique(_phrase_keys(shard, starts, 2), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["pair", "n"])


def _spell(batches: Iterator[pa.RecordBatch], longest: int, words, pairs) -> Iterator[pa.RecordBatch]:
    """The phrases of each shard, and as a phrase of no words the number of all words."""
    words, pairs = (np.frombuffer(b.value, np.uint8) for b in (words, pairs))
    names = ["lang", "phrase", "size", "n"]
    for shard in _shards(batches, words):
        for lang, count in zip(*(shard.sizes.column(c).chunks for c in ("lang", "n"))):
            yield pa.RecordBatch.from_arrays([lang, pa.array([""] * len(lang)), pa.array([0] * len(lang), pa.int32()), count], names)
        for size, phrases in enumerate(enumerate_phrases(shard, longest, pairs), 1):
            numbers = [pa.array(shard.numbers[phrases.start + step] - 1) for step in range(size)]
            yield pa.RecordBatch.from_arrays(
                [shard.languages.take(numbers[0]), pc.binary_join_element_wise(*map(shard.words.take, numbers), " "),
                 pa.array(np.full(len(phrases.start), size, np.int32)), pa.array(phrases.count)], names)


def _bitmap(keys: DataFrame):
    """The keys as a broadcast bitmap of ``FILTER_BITS`` bits, built from one part per 32,768 bits."""
    # The functions count bits from 1 on.
    bit = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    whole = bytearray(FILTER_BITS // 8)
    for row in parts.collect():
        whole[(row["part"] - 1) * 4096:row["part"] * 4096] = row["bits"]
    return keys.sparkSession.sparkContext.broadcast(bytes(whole))


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """Phrases of one to ``longest`` words that occur ``least`` times or more in a language.

    ``docs`` has columns ``text`` and ``lang`` without nulls. Returns ``lang``, ``phrase``, ``size`` in words and the
    count ``n``; the empty phrase, of size 0, stands for all words of a language.
    """
    def frequent(counted: DataFrame, key: str):
        return _bitmap(counted.groupBy(key).agg(F.sum("n").alias("n")).where(F.col("n") >= least))

    words = frequent(docs.mapInArrow(_count_words, "word bigint, n bigint"), "word")
    pairs = frequent(docs.mapInArrow(lambda batches: _count_pairs(batches, words), "pair bigint, n bigint"), "pair")
    counted = docs.mapInArrow(lambda batches: _spell(batches, longest, words, pairs),
                              "lang string, phrase string, size int, n bigint")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def _part(words: Column, first: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def score_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of several words with its weakest cut: ``a``, ``l``, ``r`` and ``score``."""
    words = F.split("phrase", " ")
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")
    cuts = phrases.where("size > 1").select(
        "lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"), salt.alias("salt"),
        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "size", "a", "k", "salt", _part(F.col("words"), 1, F.col("k")).alias("left"),
                       _part(F.col("words"), F.col("k") + 1, F.col("size")).alias("right"))
    # A frequent word is a part of very many phrases, so its count is joined in several places.
    counts = phrases.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", "salt", F.col("phrase").alias(part), F.col("n").alias(name)),
                         ["lang", "salt", part])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(cut).select(
        "lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def absorbed_phrases(phrases: DataFrame, percent: int = ABSORBING_PERCENT) -> DataFrame:
    """``lang`` and ``phrase`` of those that mostly occur inside one longer phrase."""
    words, longest = F.split("phrase", " "), phrases.select("lang", "phrase", "size", "n").where("size > 2")
    parts = longest.select("lang", "size", "n", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("width"))
    parts = parts.select("lang", "n", "words", "width", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)).alias("first"))
    inner = parts.groupBy("lang", _part(F.col("words"), F.col("first"), F.col("width")).alias("phrase")).agg(F.max("n").alias("longer"))
    return inner.join(phrases, ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("n") * percent).select("lang", "phrase")


def _best(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= limit)


def collocations(docs: DataFrame, limit: int = PHRASES_PER_LANGUAGE, least: int = LEAST_COUNT, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``limit`` phrases of each language whose words belong together most.

    A phrase of two to four words that occurs ``a`` times is cut in two parts that occur ``l`` and ``r``
    times; its score is the least of ``2,000,000 a / (l + r)``. Phrases that mostly occur inside a longer
    one are left out. ``n`` is the number of words in the language. Words are compared without regard to
    the case of A-Z and never span punctuation or line ends. A null language counts as ``und``; null and empty
    texts have no words, repeated rows count each time, and ties are ranked by the phrase.
    """
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    phrases = saved(frequent_phrases(rows, least))
    sizes = phrases.where("size = 0").select("lang", "n")
    scored = score_cuts(phrases).join(absorbed_phrases(phrases), ["lang", "phrase"], "left_anti")
    part = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    best = _best(_best(part, ["lang", "part"], limit), ["lang"], limit)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(load(spark, folder, "documents"))
