"""A folder of report files, with names that Spark's readers would skip."""

from cladeworks.jobs.report_files import profile_report_folder

# A small report made up for the test.
REPORT = ("10.0\t10\t10\tU\t0\tunclassified\n90.0\t90\t0\tR\t1\troot\n90.0\t90\t0\tD\t2\t  Bacteria\n"
          "90.0\t90\t90\tP\t3\t    Bacillota\n")


def test_folder_of_reports(spark, tmp_path):
    folder, results = tmp_path / "reports", tmp_path / "results"
    (folder / "older").mkdir(parents=True)
    for name in ("a.report", "_b +c.report", ".d.report", "e.REPORT", "notes.txt", "older/f.report"):
        (folder / name).write_text(REPORT)
    (folder / "bad.report").write_text("not a report\n")
    for _ in range(2):
        rows = profile_report_folder(spark, str(folder), str(results)).where("rank = 'Phylum'").collect()
        assert sorted((r["sample_id"], r["Phylum"], r["reads"], r["pct"]) for r in rows) == [
            (sample, "Bacillota", 90, 100.0) for sample in (".d", "_b +c", "a")]
    malformed = spark.read.parquet(f"{results}/malformed").collect()
    assert [r["file_name"] for r in malformed] == ["bad.report"]
    assert spark.read.text(f"{results}/cohort_reads.txt").count() == 2
