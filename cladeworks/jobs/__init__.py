"""Runnable jobs: each takes a session and the folder holding the landed tables
(``report_lines``, ``matrix_lines``, ``sample_sheet`` as Parquet) and returns a
DataFrame. Jobs that write tables put them under :func:`cladeworks.session.output_root`.
"""
