"""Repeated lines, removed after their first occurrence in the corpus.

Long repeats are found by winnowing: of every few neighbouring lines the one with the
smallest hash is a fingerprint, so two places that share that many lines share a
fingerprint too. Each fingerprint is compared with its first place in the corpus, the match
is extended line by line in both directions, and the later run is removed. The lines that
remain, such as repeats that stand alone, are then looked up one by one. The smallest place
of each line is the one that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cladeworks.llm.frames import load, saved

# Neighbouring lines among which the smallest hash is a fingerprint.
WINDOW = 4

MINIMA = f"""
    transform(sequence(0, greatest(size(prints) - {WINDOW}, 0)),
        j -> least({", ".join(f"get(prints, j + {k})" for k in range(WINDOW))}))
"""
# No window minimum is above a line of its window, so a line is one if it equals the largest
# minimum around it. The next fingerprint is at most a window away, so a match needs no more
# neighbours than these: beyond them, the next fingerprint extends it.
FINGERPRINTS = f"""
    filter(transform(prints, (print, i) -> if(print = greatest({", ".join(f"get(minima, i - {k})" for k in range(WINDOW))}),
        struct(print, i as place,
               array({", ".join(f"get(prints, i - {k})" for k in range(1, WINDOW))}) as before,
               array({", ".join(f"get(prints, i + {k})" for k in range(1, WINDOW))}) as after), null)), f -> f is not null)
"""
EQUAL_NEIGHBOURS = "coalesce(nullif(array_position(zip_with({0}, first.{0}, (a, b) -> coalesce(a = b, false)), false), 0), {1}) - 1"
REMAINING = """
    array_except(sequence(0, size(prints) - 1),
        coalesce(flatten(transform(runs, r -> sequence(r.start, r.stop))), cast(array() as array<int>)))
"""
# A place reaches over the blank lines on both sides of its line.
PLACES = """
    transform(remaining, i -> struct(prints[i] as print,
        coalesce(get(at, i - 1) + 1, 0) as start, coalesce(get(at, i + 1), n_lines) as stop))
"""
KEPT = """
    flatten(transform(places, (p, i) -> sequence(greatest(p.start, coalesce(get(places, i - 1).stop, 0)), p.stop - 1)))
"""
# The lambda holds the split text, which is then not split again for every line.
JOINED = r"transform(array(split(text, '\n')), lines -> array_join(transform(kept, i -> lines[i]), '\n'))[0]"


def _line_prints(source: DataFrame) -> DataFrame:
    """Line number and hash of the lines that are not blank, for every text that has some."""
    lines = source.withColumn("lines", F.split("text", "\n")).select("doc_id", "tag", F.size("lines").alias("n_lines"), F.expr(
        r"filter(transform(lines, (l, i) -> struct(i as at, if(l rlike '\\S', xxhash64(l), null) as print)), l -> l.print is not null)"
    ).alias("filled"))
    return lines.where(F.size("filled") > 0).select(
        "doc_id", "tag", "n_lines", F.col("filled.at").alias("at"), F.col("filled.print").alias("prints"))


def _repeated_runs(lines: DataFrame) -> DataFrame:
    """For each text, the runs of lines that also stand around an earlier place of a fingerprint."""
    marks = lines.withColumn("minima", F.expr(MINIMA)).select("doc_id", "tag", F.inline(F.expr(FINGERPRINTS)))
    first = marks.groupBy("print").agg(
        F.min(F.struct("doc_id", "tag", "place", "before", "after")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = marks.join(first, "print").where("struct(doc_id, tag, place) > struct(first.doc_id, first.tag, first.place)")
    runs = later.select("doc_id", "tag", F.struct(
        (F.col("place") - F.expr(EQUAL_NEIGHBOURS.format("before", WINDOW))).alias("start"),
        (F.col("place") + F.expr(EQUAL_NEIGHBOURS.format("after", WINDOW))).alias("stop")).alias("run"))
    return runs.groupBy(F.col("doc_id").alias("run_id"), F.col("tag").alias("run_tag")).agg(F.collect_set("run").alias("runs"))


def _places(lines: DataFrame) -> DataFrame:
    """One row for every line outside the repeated runs."""
    runs = _repeated_runs(lines)
    joined = lines.join(runs, F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("tag") == F.col("run_tag")), "left")
    return joined.withColumn("remaining", F.expr(REMAINING)).select("doc_id", "tag", F.inline(F.expr(PLACES)))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the lines that stand earlier in the corpus.

    Earlier means a smaller identifier, or a smaller line number in the same document.
    Blank lines are never repeats themselves; those between two removed lines go with them.
    Returns the identifier, the remaining ``text``, ``n_lines`` and ``n_removed``. A null
    text counts as empty, which is one blank line. Null identifiers count as the smallest.
    Of different texts with one identifier either can be the earlier one, and equal rows
    keep the same lines.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(content).alias("tag"), content.alias("text"))
    first = _places(saved(_line_prints(source))).groupBy("print").agg(F.min(F.struct("doc_id", "tag", "start", "stop")).alias("first"))
    places = first.groupBy(F.col("first.doc_id").alias("kept_id"), F.col("first.tag").alias("kept_tag")).agg(
        F.array_sort(F.collect_list(F.struct("first.start", "first.stop"))).alias("places"))
    joined = source.join(places, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("tag") == F.col("kept_tag")), "left")
    n_lines = F.size(F.split("text", "\n"))
    blank = ~F.col("text").rlike(r"\S")
    kept = joined.withColumn("kept", F.when(blank, F.sequence(F.lit(0), n_lines - 1)).otherwise(
        F.coalesce(F.expr(KEPT), F.array().cast("array<int>"))))
    return kept.select(F.col("doc_id").alias(doc_id), F.expr(JOINED).alias("text"), n_lines.cast("long").alias("n_lines"),
                       (n_lines - F.size("kept")).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated lines."""
    return remove_repeated_lines(load(spark, folder, "documents"))
