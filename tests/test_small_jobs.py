"""Jobs on the built reports, against rows worked out by hand."""

from __future__ import annotations

from cladeworks.jobs import approx, deliveries, extraction, profiles

GAMMA = ("Alpha", "Beta", "-", "-", "-", "Gamma", "Gamma delta")
THETA = ("Alpha", "Beta", "Eps", "Zeta", "Eta", "Theta", "Theta iota")


def rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=repr)


def test_redelivery_diff(spark, built_folder):
    assert rows(deliveries.redelivery_diff(spark, built_folder)) == [("re.delivered", *THETA, 100, 50)]


def test_estimates(spark, built_folder):
    assert rows(approx.approx_distinct_species(spark, built_folder)) == [("all", None, 2), ("study", "st1", 2)]
    assert rows(approx.approx_prevalent_species(spark, built_folder)) == [(*GAMMA, 1), (*THETA, 1)]


def test_one_report(spark, built_folder):
    assert rows(extraction.extract_one_report(spark, built_folder, "mixed.report")) == [
        ("mixed", "Alpha", *["-"] * 6, 5), ("mixed", *GAMMA[:6], "-", 1), ("mixed", *GAMMA, 34)]
    assert rows(extraction.extract_one_report(spark, built_folder, "bad_count.report")) == []


def test_exported_matrices(spark, built_folder):
    found = rows(profiles.export_extracted_tables(spark, built_folder))
    assert [(line_no, line) for name, line_no, line in found if name == "reads"] == [
        (1, "bad_after_stop\tcrlf\tmixed\tonly_u\tre.delivered\tDomain\tPhylum\tClass\tOrder\tFamily\tGenus\tSpecies"),
        (2, "6\t8\t5\t\t\tAlpha\t-\t-\t-\t-\t-\t-"), (3, "\t\t1\t\t\tAlpha\tBeta\t-\t-\t-\tGamma\t-"),
        (4, "\t\t34\t\t\t" + "\t".join(GAMMA)), (5, "\t\t\t\t50\t" + "\t".join(THETA))]
    assert [line_no for name, line_no, _ in found if name == "classified"] == [1, 2, 3, 4]


def test_whole_run(spark, built_folder, tmp_path):
    found = rows(profiles.reports_to_rank_tables(spark, built_folder, results=str(tmp_path)))
    assert len({name for name, _, _ in found}) == 20
    assert [line for name, _, line in found if name == "cohort_reads_Class_species.txt"] == [
        "Domain\tPhylum\tClass\tbad_after_stop\tcrlf\tmixed\tonly_u\tre.delivered",
        "Alpha\tBeta\t-\t0\t0\t1\t0\t0", "Alpha\tBeta\tEps\t0\t0\t0\t0\t1"]
    assert spark.read.text(f"{tmp_path}/cohort_reads.txt").count() == 5
