"""Mixing sources to target weights within a token budget.

The budget flows down a tree of domains, languages and sources. A node that can't use
its share leaves the rest to its siblings; only what a whole subtree can't use moves to
the siblings of its parent. Each source then gives its documents in seeded random order:
whole epochs first, and a prefix of the next epoch for the remaining tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cladeworks.llm.frames import load, saved

LEVELS = ["domain", "lang", "source"]
MAX_EPOCHS = 4
SEED = 17
BULK_SHARE = 0.1
LONG_WORDS = 500
DOMAIN_WEIGHTS = {"domain": {"bulk": 1.0, "short": 1.0, "long": 2.0}}
DOCS_PER_SLOT = 2000


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    named = weights.get(level)
    if not named:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(v) for pair in named.items() for v in pair])
    return F.coalesce(table[F.col(level)], F.lit(1.0))


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 budget: Column, max_epochs: int) -> DataFrame:
    """Tokens allotted to every leaf, from ``tokens`` held by each.

    A node's children fill up to a common level in proportion to their weights; a child
    that is exhausted below that level raises it for its siblings.
    """
    supply = leaves.withColumn("supply", F.col("tokens") * max_epochs)
    allotted = supply.agg(F.least(F.sum("supply"), budget).cast("double").alias("allotted"))
    for depth, level in enumerate(levels):
        parent = levels[:depth]
        nodes = supply.groupBy(*levels[:depth + 1]).agg(F.sum("supply").cast("double").alias("supply"))
        nodes = nodes.withColumn("weight", _weight(level, weights)).where("weight > 0 and supply > 0")
        nodes = nodes.join(allotted, parent) if parent else nodes.crossJoin(F.broadcast(allotted))
        order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), level)
        before = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("line", (F.col("allotted") - before) / open_weight)
        line = F.max("line").over(Window.partitionBy(*parent))
        allotted = nodes.select(*levels[:depth + 1], F.least("supply", F.col("weight") * line).alias("allotted"))
    return leaves.join(allotted, levels, "left").withColumn("allotted", F.coalesce("allotted", F.lit(0.0)))


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: Column,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED, doc_id: str = "doc_id") -> DataFrame:
    """The selected documents with ``epochs``, the number of times each is used.

    ``docs`` has the identifier, the ``levels`` columns and ``n_tokens``; ``budget`` is an
    aggregate or literal number of tokens. ``weights`` names the weight of values of a
    level; others weigh 1, and a weight of 0 leaves a subtree out. A source never gives
    more tokens than it is allotted. Null and empty level values are one value. Documents
    without tokens are not selected. Repeated rows are selected as separate documents, and
    an empty table gives an empty result.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col("n_tokens").cast("long").alias("n_tokens"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels])
    rows = saved(rows.where("n_tokens > 0"))
    leaves = saved(rows.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")))
    total = leaves.agg(F.sum("tokens").alias("n_tokens"))
    budget = F.lit(total.agg(budget).first()[0] or 0)
    plan = share_budget(leaves, levels, weights, budget, max_epochs).select(
        *levels, F.floor(F.col("allotted") / F.col("tokens")).alias("whole"),
        (F.col("allotted") % F.col("tokens")).alias("rest"),
        F.ceil(F.col("docs") / DOCS_PER_SLOT).alias("slots"))
    place = F.xxhash64(F.lit(seed), F.col("whole"), "doc_id")
    placed = (rows.join(plan, levels).withColumn("place", place)
              .withColumn("slot", F.pmod(F.shiftright("place", 20), F.col("slots"))))
    # Slots of hashed documents stand in order; only the slot in which the budget ends is sorted.
    slots = placed.groupBy(*levels, "slot").agg(F.sum("n_tokens").alias("slot_tokens"))
    earlier = Window.partitionBy(*levels).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.coalesce(F.sum("slot_tokens").over(earlier), F.lit(0)))
    placed = placed.join(slots, [*levels, "slot"])
    cut = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("slot_tokens") > F.col("rest"))
    running = F.sum("n_tokens").over(Window.partitionBy(*levels, "slot").orderBy("place", "doc_id")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    columns = ["doc_id", *levels, "n_tokens", "whole"]
    inside = placed.where(cut).withColumn("extra", (F.col("before") + running <= F.col("rest")).cast("int"))
    outside = placed.where(~cut).withColumn("extra", (F.col("before") + F.col("slot_tokens") <= F.col("rest")).cast("int"))
    chosen = inside.select(*columns, "extra").union(outside.select(*columns, "extra"))
    return chosen.select(F.col("doc_id").alias(doc_id), *levels, "n_tokens",
                         (F.col("whole") + F.col("extra")).alias("epochs")).where("epochs > 0")


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents sized in words, with their domain.

    Sources of over a tenth of all words are the ``bulk`` domain; documents of the others are
    ``long`` from 500 words on, else ``short``.
    """
    sized = saved(docs.select("doc_id", "lang", "source", F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).alias("n_tokens")))
    sources = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens").alias("total"))
    bulk = sources.crossJoin(F.broadcast(total)).where(F.col("tokens") > BULK_SHARE * F.col("total"))
    bulk = bulk.select(F.col("source").alias("bulk_source"))
    return (sized.join(bulk, sized["source"].eqNullSafe(bulk["bulk_source"]), "left")
            .withColumn("domain", F.when(F.col("bulk_source").isNotNull(), "bulk")
                        .when(F.col("n_tokens") >= LONG_WORDS, "long").otherwise("short"))
            .drop("bulk_source"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Identifier, domain, language, source, size and epochs of the documents of the mix.

    The mix has as many words as ``docs``: a quarter from bulk sources, if there are any, and of
    the others two thirds from long documents.
    """
    return mix_sources(with_domain(docs), LEVELS, DOMAIN_WEIGHTS, F.sum("n_tokens"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents."""
    return mixed_documents(load(spark, folder, "documents"))
