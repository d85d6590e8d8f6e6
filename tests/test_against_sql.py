"""Every job with a SQL statement of its result returns the same rows as DuckDB
running that statement over the same tables: on small built tables with every
kind of odd row, and on the smallest landed cohort."""

from __future__ import annotations

import pytest

from cladeworks.jobs import cohort as ch
from cladeworks.jobs import deliveries as dl
from cladeworks.jobs import extraction as ex
from cladeworks.jobs import matrices as mx
from cladeworks.jobs import profiles as pf
from tests.compare import assert_same_rows

PAIRS = {
    "extract_reports": (ex.extract_reports, ex.EXTRACTED_ABUNDANCE_SQL),
    "scan_reports": (ex.scan_reports, ex.SCAN_REPORTS_SQL),
    "parse_reports": (ex.parse_reports, ex.PARSE_REPORTS_SQL),
    "normalize_ranks": (ex.normalize_ranks, ex.NORMALIZE_RANKS_SQL),
    "truncate_reports": (ex.truncate_reports, ex.TRUNCATE_REPORTS_SQL),
    "classification_summary": (ex.classification_summary, ex.CLASSIFICATION_SUMMARY_SQL),
    "fold_unranked": (ex.fold_unranked, ex.FOLD_UNRANKED_SQL),
    "build_lineage": (ex.build_lineage, ex.BUILD_LINEAGE_SQL),
    "fold_subranks": (ex.fold_subranks, ex.FOLD_SUBRANKS_SQL),
    "drop_empty_taxa": (ex.drop_empty_taxa, ex.DROP_EMPTY_TAXA_SQL),
    "species_rows": (ex.species_rows, ex.SPECIES_ROWS_SQL),
    "latest_deliveries": (ex.latest_deliveries, ex.LATEST_DELIVERIES_SQL),
    "validate_reports": (ex.validate_reports, ex.MALFORMED_REPORTS_SQL),
    "profile_taxonomy": (pf.profile_taxonomy, pf.PROFILE_TAXONOMY_SQL),
    "rollup_reads": (pf.rollup_reads, pf.ROLLUP_READS_SQL),
    "count_species": (pf.count_species, pf.COUNT_SPECIES_SQL),
    "rollup_all_ranks": (pf.rollup_all_ranks, pf.ROLLUP_ALL_RANKS_SQL),
    "relative_abundance": (pf.relative_abundance, pf.RELATIVE_ABUNDANCE_SQL),
    "flag_abundant": (pf.flag_abundant, pf.FLAG_ABUNDANT_SQL),
    "pool_rare_taxa": (pf.pool_rare_taxa, pf.POOL_RARE_TAXA_SQL),
    "cutoff_table": (pf.cutoff_table, pf.CUTOFF_TABLE_SQL),
    "phylum_share_per_sample": (pf.phylum_share_per_sample, pf.PHYLUM_SHARE_SQL),
    "domain_reads_per_sample": (pf.domain_reads_per_sample, pf.DOMAIN_READS_SQL),
    "rank_totals_check": (pf.rank_totals_check, pf.RANK_TOTALS_CHECK_SQL),
    "write_rank_bundle": (pf.write_rank_bundle, pf.WRITE_RANK_BUNDLE_SQL),
    "combine_samples": (pf.combine_samples, pf.COMBINE_SAMPLES_SQL),
    "combine_summaries": (pf.combine_summaries, pf.COMBINE_SUMMARIES_SQL),
    "study_rank_tables": (pf.study_rank_tables, pf.STUDY_RANK_TABLES_SQL),
    "abundance_round_trip": (pf.abundance_round_trip, ex.EXTRACTED_ABUNDANCE_SQL),
    "validate_matrices": (mx.validate_matrices, mx.VALIDATE_MATRICES_SQL),
    "read_abundance_table": (mx.read_abundance_table, mx.READ_ABUNDANCE_TABLE_SQL),
    "profile_from_matrix": (mx.profile_from_matrix, mx.PROFILE_FROM_MATRIX_SQL),
    "merge_matrices": (mx.merge_matrices, mx.MERGE_MATRICES_SQL),
    "matrix_species_counts": (mx.matrix_species_counts, mx.MATRIX_SPECIES_COUNTS_SQL),
    "sample_read_totals": (ch.sample_read_totals, ch.SAMPLE_READ_TOTALS_SQL),
    "classified_fraction": (ch.classified_fraction, ch.CLASSIFIED_FRACTION_SQL),
    "read_depth_check": (ch.read_depth_check, ch.READ_DEPTH_CHECK_SQL),
    "unranked_reads_per_sample": (ch.unranked_reads_per_sample, ch.UNRANKED_READS_SQL),
    "repeated_lineages": (ch.repeated_lineages, ch.REPEATED_LINEAGES_SQL),
    "stopped_lines_per_sample": (ch.stopped_lines_per_sample, ch.STOPPED_LINES_SQL),
    "kingdom_reads": (ch.kingdom_reads, ch.KINGDOM_READS_SQL),
    "subrank_folded_reads": (ch.subrank_folded_reads, ch.SUBRANK_FOLDED_SQL),
    "taxon_lineage_conflicts": (ch.taxon_lineage_conflicts, ch.TAXON_LINEAGE_CONFLICTS_SQL),
    "taxon_prevalence": (ch.taxon_prevalence, ch.TAXON_PREVALENCE_SQL),
    "top_taxa_per_sample": (ch.top_taxa_per_sample, ch.TOP_TAXA_SQL),
    "study_rank_reads": (ch.study_rank_reads, ch.STUDY_RANK_READS_SQL),
    "control_taxa_in_samples": (ch.control_taxa_in_samples, ch.CONTROL_TAXA_SQL),
    "alpha_diversity": (ch.alpha_diversity, ch.ALPHA_DIVERSITY_SQL),
    "distance_to_study_mean": (ch.distance_to_study_mean, ch.DISTANCE_TO_STUDY_MEAN_SQL),
    "late_deliveries": (ch.late_deliveries, ch.LATE_DELIVERIES_SQL),
    "sample_sheet_coverage": (ch.sample_sheet_coverage, ch.SAMPLE_SHEET_COVERAGE_SQL),
    "sample_type_species_share": (ch.sample_type_species_share, ch.SAMPLE_TYPE_SHARE_SQL),
    "cohort_core_taxa": (ch.cohort_core_taxa, ch.COHORT_CORE_TAXA_SQL),
    "genus_profile_changes": (ch.genus_profile_changes, ch.GENUS_PROFILE_CHANGES_SQL),
    "upsert_sample_abundance": (dl.upsert_sample_abundance, ex.EXTRACTED_ABUNDANCE_SQL),
    "landing_backlog": (dl.landing_backlog, dl.LANDING_BACKLOG_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_built_tables(spark, built_folder, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, built_folder), built_folder, sql)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_smallest_cohort(spark, small_folder, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, small_folder), small_folder, sql)
