"""Typed fields and rank classification of report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.functions import digits_to_long, is_blank


def parse_reports(lines: DataFrame) -> DataFrame:
    """Split each non-blank report line on tabs into its typed fields.

    Input: ``sample_id, line_no, line``. Output: ``sample_id, line_no, n_fields,
    clade_pct, clade_reads, direct_reads, rank_code, tax_id, raw_name``.
    Counts and ids are BIGINT only when written as plain digits; anything else,
    or a missing field, gives NULL instead of an error. ``raw_name`` is the last
    field untouched, so it keeps the indentation (the whole line if there is no tab).
    """
    fields = F.split(F.col("line"), "\t", -1)
    return lines.where(~is_blank("line")).select(
        "sample_id",
        "line_no",
        F.size(fields).cast("int").alias("n_fields"),
        F.trim(F.get(fields, 0)).try_cast("double").alias("clade_pct"),
        digits_to_long(F.get(fields, 1)).alias("clade_reads"),
        digits_to_long(F.get(fields, 2)).alias("direct_reads"),
        F.get(fields, 3).alias("rank_code"),
        digits_to_long(F.get(fields, 4)).alias("tax_id"),
        F.element_at(fields, -1).alias("raw_name"),
    )


def normalized_code(rank_code) -> "F.Column":
    """Rank code with kingdoms moved below the domain (every K becomes D1)."""
    return F.replace(rank_code, F.lit(S.KINGDOM_CODE), F.lit(S.KINGDOM_REWRITE))


def line_kind(code) -> "F.Column":
    """Kind of a line from its normalised code; the first matching rule wins."""
    first = F.left(code, F.lit(1))
    return (
        F.when(code == S.STOP_CODE, S.KIND_STOP)
        .when(code.isin(*S.SUMMARY_CODES), S.KIND_SUMMARY)
        .when(~first.isin(*S.LADDER), S.KIND_UNRANKED)
        .when(F.length(code) == 1, S.KIND_MAIN)
        .otherwise(S.KIND_SUB)
    )


def ladder_position(code, kind) -> "F.Column":
    """0-based position of the code's rank letter on the ladder, for main and sub lines."""
    letters = F.array(*[F.lit(c) for c in S.LADDER])
    return F.when(
        kind.isin(S.KIND_MAIN, S.KIND_SUB),
        (F.array_position(letters, F.left(code, F.lit(1))) - 1).cast("int"),
    )


def normalize_ranks(nodes: DataFrame) -> DataFrame:
    """Classify each parsed line that has a rank code.

    Adds ``code`` (kingdom rewrite applied), ``kind`` (stop, summary, unranked,
    main or sub) and ``rank_idx`` (ladder position for main and sub lines).
    """
    return (
        nodes.where(F.col("rank_code").isNotNull())
        .withColumn("code", normalized_code(F.col("rank_code")))
        .withColumn("kind", line_kind(F.col("code")))
        .withColumn("rank_idx", ladder_position(F.col("code"), F.col("kind")))
    )
