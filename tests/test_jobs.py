import os

from testtrail.plans import jobs, repositivity


def test_cohort_job_writes_consistent_tables(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    paths = jobs.run_repositive_cohort(spark, d, scratch)
    long = spark.read.parquet(paths["long_table"])
    index = spark.read.parquet(paths["index_table"])
    cohort = spark.read.parquet(paths["cohort"])
    assert long.select("PERSON_ID").distinct().count() == index.count()
    assert index.filter("flag != 1 OR RESULT_num != 1").count() == 0
    assert cohort.count() <= index.count()
    expected = [c if c != "age" else "age_years" for c in repositivity.repositive_cohort(spark, d).columns]
    assert cohort.columns == expected
    assert cohort.filter("patterns2 = 'Abnormal' AND patterns1 = 'Normal'").count() == 0


def test_pattern_job_publishes_named_tables(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    paths = jobs.run_pattern_taxonomy(spark, d, scratch)
    assert set(paths) == {"Summary", "All"}
    detail = spark.read.parquet(paths["All"])
    total = sum(r["n_M3"] for r in detail.collect())
    assert total == repositivity.repositive_cohort(spark, d).count()
