"""Taxonomic abundance analytics on Spark.

Reads classification reports landed as text lines, flattens each taxonomy tree
into Domain-to-Species lineages, and computes per-rank read sums, relative
abundance, species counts and cutoff tables for whole cohorts of samples.
"""

__version__ = "0.1.0"
