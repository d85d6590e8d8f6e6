"""From raw documents to a training mix.

Each stage takes the documents that the stage before it kept, written as Parquet, and
applies one operator of ``cladeworks.llm``. Null and empty texts go in the first stage, repeated rows in
the second. Without documents every stage returns an empty table. Additional columns are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks.llm.decontaminate import drop_contaminated
from cladeworks.llm.exact_dedup import drop_copies
from cladeworks.llm.frames import load
from cladeworks.llm.language_id import fit_languages, keep_languages
from cladeworks.llm.mixing import mixed_documents
from cladeworks.llm.near_dedup import drop_near_copies
from cladeworks.session import checkpoint_root


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names; a null ``lang`` is filled in."""
    return keep_languages(docs, fit_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of epochs each is used for in place of any column ``epochs``."""
    mix = mixed_documents(docs).groupBy("doc_id").max("epochs").toDF("mixed_id", "epochs")
    rows = docs.select(F.struct("*").alias("row")).join(mix, F.col("row.doc_id") == F.col("mixed_id"))
    return rows.select(*[F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "epochs"], "epochs")


STAGES = [
    ("language", known_languages),
    ("exact_copies", distinct_texts),
    ("near_copies", distinct_content),
    ("benchmarks", without_benchmarks),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is kept as Parquet."""
    docs = load(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
