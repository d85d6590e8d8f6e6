"""Tables that are written: line numbers, replaced samples and writable bundles."""

from __future__ import annotations

from pyspark.sql import functions as F

from cladeworks.jobs import profiles
from cladeworks.plans.export import number_lines
from cladeworks.plans.store import KeyedStore


def test_line_numbers_have_no_gaps(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("line"))
    numbered = number_lines(rows, [F.col("key")], first=2).select("line_no", "line")
    found = numbered.agg(F.count_distinct("line_no"), F.min("line_no"), F.max("line_no")).first()
    assert tuple(found) == (300_000, 2, 300_001)


def test_removing_the_last_key_of_a_bucket(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), buckets=4)
    rows = spark.createDataFrame([(f"s{i}", i) for i in range(3)], "sample_id string, n int")
    store.replace(rows, rows)
    store.replace(rows.where("n = 1"), rows.limit(0))
    store.replace(rows.where("n = 2"), rows.limit(0))
    assert [r["sample_id"] for r in store.read().collect()] == ["s0"]


def test_bundles_can_be_written(spark, built_folder, tmp_path):
    for name, job in {"ranks": profiles.write_rank_bundle, "studies": profiles.study_rank_tables}.items():
        result = job(spark, built_folder)
        result.write.parquet(str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).count() == result.count() > 0


def test_a_replacement_writes_only_its_own_rows(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"))
    rows = spark.range(20_000).select(F.concat(F.lit("s"), F.col("id") % 100).alias("sample_id"), F.xxhash64("id").alias("n"))
    store.create(rows)

    def size() -> int:
        return sum(file.stat().st_size for file in (tmp_path / "store").rglob("*.parquet"))

    before, kept = size(), {file: file.stat().st_mtime_ns for file in (tmp_path / "store" / "rows").rglob("*.parquet")}
    one = spark.createDataFrame([("s7", 1)], "sample_id string, n bigint")
    for _ in range(2):
        store.replace(one, one)
    assert size() - before < before / 10
    assert all(file.stat().st_mtime_ns == time for file, time in kept.items())
    assert [r["n"] for r in store.read().where("sample_id = 's7'").collect()] == [1]
    assert store.read().count() == 20_000 - 200 + 1
