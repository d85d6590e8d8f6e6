"""Tab-separated text tables: the cohort matrices and the per-rank tables.

Every table is built as rows of ``line_no, line`` (line 1 is the header) and can
be written as a folder of ordered part files. Only the sorted list of sample names
— the header of a wide table — is brought to the driver; data lines are built in
tasks from one aggregate per output line. A line has a field for every sample, most
of them empty or zero, so lines are numbered, sorted and kept as lists of the filled
fields and become text last, in the tasks that write them. Tables of ``WIDE_SAMPLES``
samples or more are written compressed (gzip), as nearly all of their text repeats.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from cladeworks import schema as S
from cladeworks.plans.extract import Extraction
from cladeworks.session import checkpoint_root

TAB = "\t"
WIDE_SAMPLES = 1000


@dataclass
class TextTable:
    """Numbered lines of one or more tables that are not text yet.

    ``rows`` has ``line_no``, ``file_name`` if there are several tables, and what ``line`` makes the text of.
    """

    rows: DataFrame
    line: Column
    n_samples: int = 0

    @property
    def lines(self) -> DataFrame:
        """``file_name`` (if there are several tables), ``line_no, line``."""
        return self.rows.select(*[c for c in ("file_name", "line_no") if c in self.rows.columns], self.line.alias("line"))


def number_lines(df: DataFrame, order: list[Column], first: int = 1,
                 by: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``line_no``: the position of each row in ``order`` within its ``by`` key,
    counting from ``first``.

    Distributed: rows are range-partitioned and sorted on ``by + order``; a row's
    position is its index among the rows of its key inside its partition plus the
    rows of that key in earlier partitions. The counts table has at most one row per
    partition and key boundary, so it stays small.
    """
    by = list(by or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Kept once: a second evaluation would sample other range boundaries.
    checkpoint_root(spark)
    indexed = ranged.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mono"),
    ).checkpoint(eager=True)
    counts = indexed.groupBy("__part", *by).agg(
        F.count("*").alias("__n"), F.min("__mono").alias("__start")
    )
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", *by, "__start", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")
    )
    return (
        indexed.join(offsets, ["__part", *by])
        .withColumn(
            "line_no",
            (F.col("__offset") + F.col("__mono") - F.col("__start") + F.lit(first)).cast("bigint"),
        )
        .drop("__part", "__mono", "__offset", "__start")
    )


def cohort_sample_names(samples: DataFrame) -> list[str]:
    """Sample names ordered by their report file name (binary order)."""
    rows = samples.select("sample_id").distinct().orderBy(
        F.concat(F.col("sample_id"), F.lit(S.REPORT_SUFFIX))
    ).collect()
    return [r[0] for r in rows]


def _with_header(numbered: DataFrame, fields: list[str], names: list[str]) -> TextTable:
    """The table whose lines have a field ``v`` for each sample, then ``names``."""
    samples = fields[:len(fields) - len(names)]
    header = numbered.sparkSession.createDataFrame([(1, TAB.join(fields))], "line_no bigint, header string")
    text = F.concat_ws(TAB, _cells(F.col("m"), "v", len(samples), ""), *names)
    return TextTable(header.unionByName(numbered.select("line_no", "m", *names), allowMissingColumns=True),
                     F.coalesce("header", text), len(samples))


def _placed(rows: DataFrame, samples: list[str]) -> DataFrame:
    """The rows with ``at``, the position of their sample in the header."""
    places = rows.sparkSession.createDataFrame(list(enumerate(samples)), "at int, header_name string")
    return rows.join(places, F.col("sample_id") == F.col("header_name")).drop("header_name")


def _cells(entries: Column, field: str, width: int, absent: str) -> Column:
    """One field per sample from ``entries`` sorted by ``at``; the gaps between them are filled."""
    def with_gap(entry: Column, i: Column) -> Column:
        before = F.coalesce(F.get(entries, i - 1)["at"], F.lit(-1))
        return F.concat(F.repeat(F.lit(absent + TAB), entry["at"] - before - 1), entry[field])

    rest = F.lit(width - 1) - F.element_at(entries, -1)["at"]
    return F.concat(F.array_join(F.transform(entries, with_gap), TAB), F.repeat(F.lit(TAB + absent), rest))


def _entries(*values: Column) -> Column:
    return F.array_sort(F.collect_list(F.struct("at", *values)))


def abundance_matrix_lines(extraction: Extraction, samples: list[str] | None = None) -> DataFrame:
    """The lines of :func:`abundance_matrix` as ``line_no, line``."""
    return abundance_matrix(extraction, samples).lines


def abundance_matrix(extraction: Extraction, samples: list[str] | None = None) -> TextTable:
    """The cohort abundance matrix as a text table.

    Header: sample names, then Domain..Species. One line per distinct lineage in
    order of first appearance (samples in file-name order, then line order): each
    sample's reads as a whole number, empty where absent, then the seven names.
    """
    samples = cohort_sample_names(extraction.samples) if samples is None else samples
    folded = extraction.folded.where(F.col("reads") > 0)
    per_lineage = _placed(folded, samples).groupBy(*S.RANKS).agg(
        _entries(F.col("reads").cast("string").alias("v")).alias("m"),
        F.min(F.struct(F.concat(F.col("sample_id"), F.lit(S.REPORT_SUFFIX)), F.col("first_line"))).alias("seen"),
    )
    return _with_header(number_lines(per_lineage, [F.col("seen")], first=2), [*samples, *S.RANKS], S.RANKS)


def summary_matrix_lines(extraction: Extraction, samples: list[str] | None = None) -> DataFrame:
    """The lines of :func:`summary_matrix` as ``line_no, line``."""
    return summary_matrix(extraction, samples).lines


def summary_matrix(extraction: Extraction, samples: list[str] | None = None) -> TextTable:
    """The cohort classification summary as a text table.

    Header: sample names, ``Label``, ``Name``. One line per distinct (Label, Name)
    in order of first appearance; each sample's reads (summed over repeated pairs)
    as a whole number, empty where absent; names keep their indentation.
    """
    samples = cohort_sample_names(extraction.samples) if samples is None else samples
    per_pair_sample = extraction.summary.groupBy("Label", "Name", "sample_id").agg(
        F.sum("reads").cast("bigint").alias("reads"),
        F.min("line_no").alias("first_line"),
    )
    per_pair = _placed(per_pair_sample, samples).groupBy("Label", "Name").agg(
        _entries(F.col("reads").cast("string").alias("v")).alias("m"),
        F.min(F.struct(F.concat(F.col("sample_id"), F.lit(S.REPORT_SUFFIX)), F.col("first_line"))).alias("seen"),
    )
    names = ["Label", "Name"]
    return _with_header(number_lines(per_pair, [F.col("seen")], first=2), [*samples, *names], names)


def _rank_table_entries(rows: DataFrame, family: str, samples: list[str]) -> DataFrame:
    """``rank, is_other, Domain..Species, m, with_pct``: one row per line of the rank tables of one family.

    ``m`` lists the filled fields: the place ``at`` of the sample, its value ``v`` and its percentage ``p``.
    """
    with_pct = family in (S.FAMILY_READS, S.FAMILY_CUTOFF)
    measure = "n_species" if family == S.FAMILY_SPECIES else "reads"
    other = F.col("is_other") if family == S.FAMILY_CUTOFF else F.lit(False)
    share = F.format_number(F.col("pct"), S.PCT_DECIMALS) if with_pct else F.lit(None).cast("string")
    return _placed(rows.withColumn("is_other", other), samples).groupBy("rank", "is_other", *S.RANKS).agg(
        _entries(F.col(measure).cast("string").alias("v"), share.alias("p")).alias("m")).withColumn("with_pct", F.lit(with_pct))


def _rank_table_line(width: int) -> Column:
    # Names below the row's rank are NULL and drop out of the joined line, as do percentages where there are none.
    shares = F.when(F.col("with_pct"), _cells(F.col("m"), "p", width, "0." + "0" * S.PCT_DECIMALS))
    return F.concat_ws(TAB, *S.RANKS, _cells(F.col("m"), "v", width, "0"), shares)


def rank_table_data(rows: DataFrame, family: str, samples: list[str]) -> DataFrame:
    """Data lines of the rank tables of one family, for every rank in ``rows``.

    ``rows`` holds the family's rows (reads/pct, n_species, or reads/pct/is_other).
    Output: ``rank, is_other, Domain..Species, line`` with one line per prefix:
    names, each sample's value (0 when absent) and, for reads and cutoff tables,
    each sample's percentage with four decimals, rounded half to even from the
    double's exact value.
    """
    return _rank_table_entries(rows, family, samples).select("rank", "is_other", *S.RANKS, _rank_table_line(len(samples)).alias("line"))


def rank_table_header(rank: str, family: str, samples: list[str]) -> str:
    with_pct = family in (S.FAMILY_READS, S.FAMILY_CUTOFF)
    return TAB.join([*S.prefix(rank), *samples, *([f"%-{s}" for s in samples] if with_pct else [])])


def rank_tables_text(families: dict[str, DataFrame], samples: list[str], names: dict) -> TextTable:
    """Several rank tables as text tables.

    ``families`` maps a family to its rows (all ranks); ``names`` maps
    ``(rank, family)`` to the file name of each table to produce. All tables are
    numbered in one distributed sort: lines by prefix in binary order, pooled
    ``Other`` lines after all kept lines.
    """
    spark = next(iter(families.values())).sparkSession
    data = None
    for family, rows in families.items():
        wanted = [rank for (rank, fam) in names if fam == family]
        if not wanted:
            continue
        name_of = F.lit(None).cast("string")
        for rank in wanted:
            name_of = F.when(F.col("rank") == rank, F.lit(names[(rank, family)])).otherwise(name_of)
        part = _rank_table_entries(rows.where(F.col("rank").isin(*wanted)), family, samples).select(
            name_of.alias("file_name"), "is_other", *S.RANKS, "m", "with_pct"
        )
        data = part if data is None else data.unionByName(part)
    order = [F.col("is_other"), *[F.col(r) for r in S.RANKS]]
    numbered = number_lines(data, order, first=2, by=["file_name"]).drop("is_other")
    headers = spark.createDataFrame(
        [(file_name, 1, rank_table_header(rank, family, samples)) for (rank, family), file_name in names.items()],
        "file_name string, line_no bigint, header string",
    )
    return TextTable(headers.unionByName(numbered, allowMissingColumns=True),
                     F.coalesce("header", _rank_table_line(len(samples))), len(samples))


def rank_table_name(base: str, rank: str, family: str, cutoff: int) -> str:
    """File name of a rank table: ``<base>_<Rank>_reads.txt``, ``..._species.txt``
    or ``..._reads_cutoff<N>.txt``."""
    if family == S.FAMILY_READS:
        return f"{base}_{rank}_reads.txt"
    if family == S.FAMILY_SPECIES:
        return f"{base}_{rank}_species.txt"
    return f"{base}_{rank}_reads_cutoff{cutoff}.txt"


def _text_writer(table: TextTable, keys: list[str]) -> DataFrameWriter:
    """Writer of the text of ``table``, ordered by ``keys`` across the part files.

    Rows are sorted before they become text. The number of parts is fixed, since the size of the rows says little
    about the size of their text.
    """
    n = int(table.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = table.rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    writer = ordered.select(*keys[:-1], table.line.alias("line")).write.mode("overwrite")
    if table.n_samples < WIDE_SAMPLES:
        return writer
    return writer.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")


def write_text_table(table: TextTable, path: str) -> None:
    """Write one table as text, ordered across the part files."""
    _text_writer(table, ["line_no"]).text(path)


def write_text_tables(tables: TextTable, folder: str) -> None:
    """Write each table in ``tables`` as text.

    Each table is the folder ``file_name=<name>`` under ``folder``; only the tables
    present in ``tables`` are replaced, so a rerun replaces tables of the same name.
    """
    # A name that can't be null is written in the order given, without another sort by name.
    named = replace(tables, rows=tables.rows.withColumn("file_name", F.coalesce("file_name", F.lit("unnamed"))))
    (
        _text_writer(named, ["file_name", "line_no"])
        .option("partitionOverwriteMode", "dynamic").partitionBy("file_name").text(folder)
    )
