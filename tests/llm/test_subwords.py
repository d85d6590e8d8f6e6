"""Subword ids against the sentencepiece library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from cladeworks.llm import subwords

PATH = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = " ab▁eth.\n\t\x00ﬁé漢😀<s>0x41  "
    odd = [None, "", " ", "   ", "▁", " a", "<s>", "</s> x", "<0x41>", "\n", "same words", "same words"]
    return [*odd, *("".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(400)),
            "".join(rng.choices("abcdef", k=30_000)), " ".join(["long text"] * 200_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n long")


def test_ids_and_texts_equal_the_library(docs, texts, library):
    encoded = subwords.encode_texts(docs, subwords.read_model(PATH))
    for row in subwords.decode_ids(encoded, subwords.read_model(PATH)).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text)
        assert row["text"] == library.decode(row["ids"])


def test_any_ids_are_decoded_as_the_library_does(spark, library):
    rng = random.Random(4)
    some = [0, 2, 35, 200, 240, 143, library.piece_to_id("▁"), library.piece_to_id("▁▁")]
    lists = [[1] * rng.randint(0, 1) + rng.choices([*some[:1], *some[2:], *range(300, 400)], k=rng.randint(0, 6)) for _ in range(500)]
    rows = spark.createDataFrame([(i, ids) for i, ids in enumerate([*lists, None])], "doc_id long, ids array<int>")
    for row in subwords.decode_ids(rows, subwords.read_model(PATH)).collect():
        assert row["text"] == library.decode(row["ids"] or [])


def test_document_digests(spark, docs, texts, library, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = subwords.document_subwords(spark, str(tmp_path), PATH).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_no_documents_and_other_vocabularies(docs):
    model = subwords.read_model(PATH)
    assert subwords.decode_ids(subwords.encode_texts(docs.where(F.lit(False)), model), model).collect() == []
    with pytest.raises(Exception):
        subwords.Vocabulary(b"not a vocabulary")
