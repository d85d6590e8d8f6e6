"""Secrets in texts: candidate strings, filtered by a random forest.

A candidate is a string of at least sixteen letters, digits and code punctuation with a
digit in it, or any string that is assigned to a credential word, however short. Many are
harmless: identifiers, numbers, paths, ordinary words. The forest learns from labelled
findings which ones are, by length, changes between letters and digits, coverage by dictionary
words, likeness to a path, and the words before the candidate.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each pattern starts where the last match ended and has two groups: the text since then, and the candidate.
LONG_STRING = r"(?s)\G(.*?)((?=[A-Za-z0-9+/=_.\-]{16})[A-Za-z+/=_.\-]*+[0-9][A-Za-z0-9+/=_.\-]*+)"
ASSIGNED = (r"(?s)\G(.*?(?i:token|secret|password|passwd|pwd|key|credential|passphrase)[\"']?[ \t]{0,3}[=:][ \t]{0,3}[\"']?)"
            r"([^\s\"'`,;<>(){}]{4,})")
CONTEXT_CHARS = 40
DICTIONARY_WORDS = 300
TREES = 40

CREDENTIAL_WORDS = r"(?i)\b(token|secret|password|passwd|pwd|key|auth|bearer|credential|api)\b"
HARMLESS_WORDS = r"(?i)\b(sha1?|sha256|md5|hash|digest|commit|uuid|id|phone|card|account|iban|version)\b"

FEATURES = {
    "f_length": "length(secret)",
    "f_changes": "regexp_count(secret, '(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])') / length(secret)",
    "f_case_changes": "regexp_count(secret, '(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])') / length(secret)",
    "f_digits": "regexp_count(secret, '[0-9]') / length(secret)",
    "f_kinds": "size(array_distinct(split(secret, '')))",
    "f_path": "regexp_count(secret, '[/.]') / length(secret)",
    "f_extension": r"cast(secret rlike '\\.[a-z]{2,4}$' as int)",
    "f_quoted": """cast(before rlike '["\\']$' as int)""",
    "f_assigned": """cast(before rlike '[=:] *["\\']?$' as int)""",
}


def common_words(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> list[str]:
    """The ``size`` most frequent words of four letters or more, counted over all texts."""
    words = docs.select(F.explode(F.split(F.lower(F.col(f"`{text}`")), r"[^a-z]+")).alias("word"))
    rows = words.where("length(word) >= 4").groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [row["word"] for row in rows.collect()]


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place of every candidate, with the text before it.

    Columns: the identifier, ``secret``, ``at`` (position of its first character) and ``before`` (up to
    ``CONTEXT_CHARS`` characters since the last candidate). Null and empty texts have no candidates; repeated rows are all reported.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    places = None
    for pattern in (LONG_STRING, ASSIGNED):
        found = F.arrays_zip(*[F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias(name)
                               for group, name in ((1, "gap"), (2, "secret"))])
        # Only lengths are carried on, not the text between candidates.
        found = rows.select("row", "doc_id", F.posexplode(found).alias("n", "c")).select(
            "row", "doc_id", "n", "c.secret", F.length("c.gap").alias("gap"), F.length("c.secret").alias("size"),
            F.right("c.gap", F.lit(CONTEXT_CHARS)).alias("before"))
        earlier = Window.partitionBy("row").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
        start = F.coalesce(F.sum(F.col("gap") + F.col("size")).over(earlier), F.lit(0)) + F.col("gap") + 1
        found = found.select("row", "doc_id", start.cast("int").alias("at"), F.struct("size", "secret", "before").alias("c"))
        places = found if places is None else places.union(found)
    # A long string that is assigned is found by both patterns.
    whole = places.groupBy("row", "doc_id", "at").agg(F.max("c").alias("c"))
    return whole.select(F.col("doc_id").alias(doc_id), "c.secret", "at", "c.before")


def _with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    covered = F.regexp_count(F.lower("secret"), F.lit("|".join(sorted(dictionary, key=len, reverse=True)) or "(?!)"))
    return findings.withColumns({
        **{name: F.expr(rule).cast("double") for name, rule in FEATURES.items()},
        "f_dictionary": covered.cast("double") / F.length("secret"),
        "f_credential": F.col("before").rlike(CREDENTIAL_WORDS).cast("double"),
        "f_harmless": F.col("before").rlike(HARMLESS_WORDS).cast("double")})


def fit_filter(findings: DataFrame, dictionary: list[str]) -> PipelineModel | None:
    """A forest from findings with a ``label`` (1 for a real secret, 0 for a false one).

    Rows without a label are left out. If only one of the labels occurs there is nothing to
    learn, and the result is None.
    """
    rows = _with_features(findings.where("label in (0, 1)").withColumn("label", F.col("label").cast("double")), dictionary)
    if rows.select("label").distinct().count() < 2:
        return None
    names = [*FEATURES, "f_dictionary", "f_credential", "f_harmless"]
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=3, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(rows)


def judge(found: DataFrame, model: PipelineModel | None, dictionary: list[str], doc_id: str = "doc_id") -> DataFrame:
    """Candidates with ``score``, the share of the forest that takes them for secrets.

    ``is_secret`` is set from one half on. Without a model every candidate is reported as a
    secret with a null score.
    """
    columns = [doc_id, "secret", "at", "score", F.coalesce(F.col("score") >= 0.5, F.lit(True)).alias("is_secret")]
    if model is None:
        return found.withColumn("score", F.lit(None).cast("double")).select(*columns)
    scored = model.transform(_with_features(found, dictionary))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*columns)


def scan(docs: DataFrame, model: PipelineModel | None, dictionary: list[str], doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """All candidates of the documents, judged by the forest."""
    return judge(find_candidates(docs, doc_id, text), model, dictionary, doc_id)
