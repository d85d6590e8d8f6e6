"""Encoding texts to the subword ids of a SentencePiece vocabulary, and decoding them.

For merge-type vocabularies: a text starts as single characters, and the adjacent pair with the
best score is merged until no pair forms a piece. No piece holds a space after another
character, so a text is cut before its spaces and each distinct stretch is merged once per
task. All ids of a stretch are compared with those of the sentencepiece library.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from cladeworks.llm.frames import load
from cladeworks.llm.words import text_slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNKNOWN_TEXT = " ⁇ "
MEMO_STRETCHES = 300_000
LONG_STRETCH = 100
NO_PIECE = float("inf")

# The library decodes every byte that is not part of a valid character to a character of its own.
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class Vocabulary:
    """The pieces of a merge-type model, read from the content of its file."""

    def __init__(self, content: bytes):
        model = model_format.ModelProto.FromString(content)
        kinds = model_format.ModelProto.SentencePiece
        used = {p.type for p in model.pieces}
        if (model.trainer_spec.model_type != model_format.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or model.trainer_spec.treat_whitespace_as_suffix or used & {kinds.USER_DEFINED, kinds.UNUSED}):
            raise ValueError("Only merge-type vocabularies with byte pieces and without user-defined pieces are supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.prefixed = model.normalizer_spec.add_dummy_prefix
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.ranks = {p.piece: -p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        # Only the space of a piece at the start of a text is dropped in decoding.
        self.leads = np.array([p.type == kinds.NORMAL and p.piece.startswith(SPACE) for p in model.pieces])
        self.silent = np.array([p.type == kinds.CONTROL for p in model.pieces])
        self.cuts = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        surfaces = {kinds.CONTROL: lambda p: b"", kinds.UNKNOWN: lambda p: UNKNOWN_TEXT.encode(),
                    kinds.BYTE: lambda p: bytes([int(p[1:-1], 16)])}
        self.surfaces = pa.array([surfaces.get(p.type, lambda p: p.replace(SPACE, " ").encode())(p.piece)
                                  for p in model.pieces], pa.large_binary())

    def stretches(self, text: str) -> list[str]:
        """The parts of a normalised text that no piece reaches across."""
        return STRETCH.findall(text) if self.cuts else [text] if text else []

    def merge(self, text: str) -> list[int]:
        """Ids of a stretch, from an agenda of adjacent symbol pairs in the order of their scores."""
        found = []
        for symbol in self._merge_short(text) if len(text) <= LONG_STRETCH else self._merge_long(text):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found += [self.bytes[b] for b in symbol.encode()]
        return found

    def _merge_short(self, text: str) -> list[str]:
        """With an agenda that holds just the present pairs, in the order of the text."""
        symbols, rank_of = list(text), self.ranks.get
        agenda = [rank_of(pair, NO_PIECE) for pair in map(add, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != NO_PIECE:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank_of(symbols[i] + symbols[i + 1], NO_PIECE)
            if i:
                agenda[i - 1] = rank_of(symbols[i - 1] + symbols[i], NO_PIECE)
        return symbols

    def _merge_long(self, text: str) -> list[str]:
        """With a heap as agenda, which is slower for a word but grows well with the length."""
        symbols, ranks = list(text), self.ranks
        size = len(symbols)
        agenda = [(ranks[pair], i, i + 1, pair) for i, pair in enumerate(map(add, symbols, symbols[1:])) if pair in ranks]
        heapify(agenda)
        before, after = [*range(-1, size - 1)], [*range(1, size + 1)]
        while agenda:
            _, left, right, pair = heappop(agenda)
            # An earlier merge may have taken one of the two symbols.
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            previous, following = before[left], after[right]
            after[left] = following
            if following < size:
                before[following] = left
                joined = pair + symbols[following]
                if joined in ranks:
                    heappush(agenda, (ranks[joined], left, following, joined))
            if previous >= 0:
                joined = symbols[previous] + pair
                if joined in ranks:
                    heappush(agenda, (ranks[joined], previous, left, joined))
        return [symbol for symbol in symbols if symbol]

    def merge_all(self, stretches: list[str]) -> dict[str, bytes]:
        """Ids of each stretch as 32-bit integers; raises if the library finds others."""
        found = {s: self.merge(s) for s in stretches}
        # The library itself puts a space before each text.
        expected = self.library.encode([s[1:] if self.prefixed and len(s) > 1 else s for s in stretches])
        for (stretch, ids), others in zip(found.items(), expected):
            if ids != others and not (self.prefixed and stretch == SPACE):
                raise ValueError(f"The sentencepiece library encodes {stretch[:50]!r} differently")
        return {s: array("i", ids).tobytes() for s, ids in found.items()}


def _encode(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(content)
    # Stretches met once, and those met in several slices, which are kept longer.
    recent: dict[str, bytes] = {}
    common: dict[str, bytes] = {}
    for batch in text_slices(batches):
        texts = vocabulary.library.normalize(pc.fill_null(batch.column("text"), "").to_pylist())
        parts = [vocabulary.stretches(text) for text in texts]
        found = set().union(*parts) - common.keys()
        for stretch in found & recent.keys():
            common[stretch] = recent.pop(stretch)
        new = vocabulary.merge_all(sorted(found - common.keys()))
        known = common | new
        ids = [b"".join(map(known.__getitem__, p)) for p in parts]
        recent |= {stretch: merged for stretch, merged in new.items() if len(stretch) <= LONG_STRETCH}
        common = {} if len(common) > MEMO_STRETCHES else common
        recent = {} if len(recent) > MEMO_STRETCHES else recent
        ends = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(content)
    for batch in batches:
        lists = batch.column("ids")
        bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
        ids = lists.flatten()
        surfaces = vocabulary.surfaces.take(ids)
        _, offsets, data = surfaces.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        data, ids = memoryview(data or b""), ids.to_numpy()
        texts = []
        for start, stop in zip(bounds, bounds[1:]):
            text = bytes(data[offsets[start]:offsets[stop]])
            if vocabulary.prefixed and text.startswith(b" "):
                spoken = ids[start:stop][~vocabulary.silent[ids[start:stop]]]
                text = text[1:] if vocabulary.leads[spoken[0]] else text
            texts.append(text.decode("utf-8", "each_byte"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(texts, pa.string())],
                                         ["doc_id", "ids", "text"])


def read_model(path: str) -> bytes:
    """The content of a vocabulary file, which tasks get with their code (half a megabyte for 32,000 pieces)."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the subword ids of each whole text, without begin or end ids.

    Null and empty texts have an empty list. Repeated rows are each encoded, and other columns are
    ignored, whatever their names.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(lambda batches: _encode(batches, model), schema)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; a null list gives an empty text.

    Begin and end ids stand for nothing; bytes on both sides of one are read together.
    """
    rows = encoded.select("doc_id", "ids")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string"
    return rows.mapInArrow(lambda batches: _decode(batches, model), schema)


def document_subwords(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Number of subwords of every document, with digests of its ids and of the text decoded from them."""
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    decoded = decode_ids(encode_texts(load(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
