"""Written text tables, line by line, on small tables made up for the tests."""

from __future__ import annotations

from pathlib import Path

from cladeworks.jobs import approx, profiles

READS_FILE = ("s2\ts1\tDomain\tPhylum\tGenus\r\n"
              "5\t\tAlpha\tBeta\tGamma\n"
              "\t7.0\tAlpha\tBeta\t-\n"
              "0\t\tAlpha\tBeta\tDelta\n"
              "1\t3\tAlpha\t\tEps\n"
              "\t\tZeta\tEta\tTheta\n"
              "\n"
              "1\t\tAlpha\t-\tEps\n")

# Phyla that reach 30 reads in the built reports. The sample only_u has no taxa.
WIDE_TABLE = [
    "Domain\tPhylum\tbad_after_stop\tcrlf\tmixed\tonly_u\tre.delivered"
    "\t%-bad_after_stop\t%-crlf\t%-mixed\t%-only_u\t%-re.delivered",
    "Alpha\tBeta\t0\t0\t35\t0\t50\t0.0000\t0.0000\t87.5000\t0.0000\t100.0000",
    "Alpha\tOther\t6\t8\t5\t0\t0\t100.0000\t100.0000\t12.5000\t0.0000\t0.0000"]


def written(folder: Path) -> dict[str, list[str]]:
    """The lines of each table in a folder of written tables."""
    return {table.name.removeprefix("file_name="): "".join(part.read_text() for part in sorted(table.glob("part-*"))).splitlines()
            for table in folder.glob("file_name=*")}


def test_a_rerun_replaces_tables_and_bundle(spark, built_folder, tmp_path):
    for cutoff in (1, 30, 30):
        profiles.write_rank_tables(spark, built_folder, cutoff=cutoff, results=str(tmp_path))
        bundle = profiles.write_rank_bundle(spark, built_folder, cutoff, str(tmp_path))
    tables = written(tmp_path / "Results")
    assert len(tables) == 26
    assert tables["cohort_Phylum_reads_cutoff30.txt"] == WIDE_TABLE
    pooled = bundle.where("table_family = 'cutoff' and rank = 'Species' and not is_other").select("Species").distinct()
    assert sorted(r[0] for r in pooled.collect()) == ["Gamma delta", "Theta iota"]


def test_summary_and_wide_tables(spark, built_folder):
    summary = profiles.write_summary_table(spark, built_folder).orderBy("line_no").collect()
    assert [r["line"] for r in summary] == [
        "bad_after_stop\tcrlf\tmixed\tonly_u\tre.delivered\tLabel\tName", "1\t2\t10\t7\t5\tU\tunclassified",
        "6\t8\t90\t\t100\tR\troot", "\t\t82\t\t\tR1\t  cellular things"]
    wide = profiles.wide_rank_table(spark, built_folder, cutoff=30).orderBy("line_no").collect()
    assert [r["line"] for r in wide] == WIDE_TABLE


def test_quantiles_by_nearest_rank(spark, tmp_path):
    rows = []
    for share in range(1, 26):
        lines = ["0\t100\t0\tD\t1\tAlpha", f"0\t{share}\t{share}\tP\t2\t  Beta", f"0\t{100 - share}\t{100 - share}\tP\t3\t  Eta"]
        rows += [(f"{share}.report", i, line) for i, line in enumerate(lines, 1)]
    landed = spark.createDataFrame(rows, "file_name string, line_no long, line string").selectExpr("*", "timestamp'2026-01-01' as landed_at")
    landed.write.parquet(f"{tmp_path}/report_lines.parquet")
    found = {r["Phylum"]: tuple(round(value, 9) for value in r[2:]) for r in approx.approx_taxon_quantiles(spark, str(tmp_path)).collect()}
    assert found == {"Beta": (25, 7.0, 13.0, 19.0, 24.0), "Eta": (25, 81.0, 87.0, 93.0, 98.0)}
    chosen, = approx.choose_cutoff_for_table_size(spark, str(tmp_path), "Phylum", 1).collect()
    assert (chosen["cutoff"], chosen["n_kept"], chosen["n_other_rows"]) == (26, 1, 25)
