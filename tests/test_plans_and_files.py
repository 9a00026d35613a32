import datetime as dt
import os

from testtrail.operators import history as H
from testtrail.sources import files
from tests.helpers import raw_lab_rows, valid_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_entity_labels_take_two_exchanges_and_no_join(spark):
    first = H.first_positives(valid_rows(spark, {1: [1, 0, 0, 1], 2: [0, 1]}))
    plan = _plan(first.select("PERSON_ID", "flag_seq", "patterns", "patterns2"))
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan, plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_history_jobs_read_the_tests_at_most_twice(spark, data_root):
    from testtrail.plans import repositivity as R
    d = os.path.join(data_root, "sf0.001")
    for job, scans in ((R.gap_extremes, 1), (R.repositive_index_table, 1), (R.repositive_gaps_person, 1),
                       (R.repositive_long_table, 2), (R.repositive_gaps_long_person, 2)):
        assert _plan(job(spark, d)).count("FileScan parquet") == scans, job.__name__


def test_scan_prunes_columns(spark, data_root):
    from testtrail.plans import repositivity as R
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(R.classify_conservative(spark, d))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("RESULT_VERIFY_DATE" not in line and "received_at" not in line for line in scan), scan


def test_csv_round_trip_and_part_files(spark, scratch):
    # Invented records for the test: two part files with different column orders, one non-part file.
    rows = [(1, "t_1.csv", 5, 50, "3/5/2020 7:05:09", " NEG ", "CoViD19 RT-PCR"),
            (2, "t_1.csv", 5, 50, "3/6/2020 7:05", "2019-nCoV DETECTED", "CoViD19 RT-PCR")]
    df = raw_lab_rows(spark, rows).select("src_order", "PERSON_ID", "DATE_COLLECTED", "RESULT", "ASSAY")
    folder = os.path.join(scratch, "parts")
    os.makedirs(folder)
    with open(os.path.join(folder, "t_1.csv"), "w") as f:
        f.write("src_order,PERSON_ID,DATE_COLLECTED,RESULT,ASSAY\n1,5,3/5/2020 7:05:09, NEG ,CoViD19 RT-PCR\n")
    with open(os.path.join(folder, "c19_2.csv"), "w") as f:
        f.write("PERSON_ID,src_order,RESULT,DATE_COLLECTED,ASSAY\n5,2,2019-nCoV DETECTED,3/6/2020 7:05,NA\n")
    with open(os.path.join(folder, "r_2020.csv"), "w") as f:
        f.write("PERS_ID,AGE\n5,45 Years\n")
    with open(os.path.join(folder, "t_10.csv"), "w") as f:
        f.write("src_order,PERSON_ID,DATE_COLLECTED,RESULT,ASSAY\n9,9,3/5/2020 7:05:09,NEG,CoViD19 RT-PCR\n")
    got = files.read_part_files(spark, folder, time_columns=("DATE_COLLECTED",))
    out = {r["src_order"]: (r["part"], r["RESULT"], r["ASSAY"], r["DATE_COLLECTED"]) for r in got.collect()}
    assert out == {
        "1": ("1", "NEG", "CoViD19 RT-PCR", dt.datetime(2020, 3, 5, 7, 5, 9)),
        "2": ("192", "2019-nCoV DETECTED", None, dt.datetime(2020, 3, 6, 7, 5)),
    }
    target = os.path.join(scratch, "out")
    files.write_csv(df, target)
    back = files.read_csv_null_tokens(spark, target, types={"src_order": "bigint", "PERSON_ID": "bigint"})
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    files.write_named_tables({"Summary": df, "All": df}, os.path.join(scratch, "named"))
    assert spark.read.parquet(os.path.join(scratch, "named", "All")).count() == 2


def test_inferred_csv(spark, scratch):
    with open(os.path.join(scratch, "t.csv"), "w") as f:
        f.write('a,b,c\n1,2.5,"x, ""y"""\n2,NA,NA\n')
    got = files.read_inferred_csv(spark, os.path.join(scratch, "t.csv"))
    assert [t for _, t in got.dtypes] == ["int", "double", "string"]
    assert [tuple(r) for r in got.orderBy("a").collect()] == [(1, 2.5, 'x, "y"'), (2, None, None)]


def test_large_csv_files_are_split(spark, scratch):
    with open(os.path.join(scratch, "t_1.csv"), "w") as f:
        f.write("a,b\n" + "1,some text\n" * 20_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        for frame in (files.read_typed_csv(spark, os.path.join(scratch, "t_1.csv")), files.read_part_files(spark, scratch)):
            assert frame.rdd.getNumPartitions() > 2 and frame.where("b = 'some text'").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_materialize_round_trip_keeps_names_types_and_rows(spark):
    from testtrail.session import materialize

    rows = [("45 Years", 45.0, dt.datetime(2020, 3, 1, 8, 0), None), (None, None, None, 2), ("1 Days", 0.0, None, 3)]
    df = spark.createDataFrame(rows, "AGE string, age double, t timestamp, n int")
    copy = materialize(df)
    assert copy.columns == df.columns
    assert copy.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(repr, copy.collect())) == sorted(map(repr, df.collect()))
    assert "Scan parquet" in _plan(copy) or "FileScan" in _plan(copy)
