"""Results that can be written, and rows with a missing id or value, on rows made up for the test."""

from testtrail.functions import recode, text
from testtrail.operators import matching, stats
from testtrail.plans import report, repositivity
from testtrail.sources import files


def test_columns_that_differ_in_case_can_be_written(spark, data_root, scratch):
    for i, job in enumerate((repositivity.adult_risk_factors, repositivity.repositive_cohort, report.bmi_clean)):
        found = job(spark, f"{data_root}/sf0.001")
        found.write.parquet(f"{scratch}/{i}")
        assert found.sparkSession.read.parquet(f"{scratch}/{i}").columns == found.columns
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_only_the_given_layouts_are_read(spark):
    frame = spark.createDataFrame([("003/5/2020 7:05",), ("3/5/2020 7:05",), ("3/5/2020 7:5",)], "t string")
    assert [r[0] is None for r in frame.select(recode.parse_collection_time("t")).collect()] == [True, False, True]
    frame = spark.createDataFrame([("NaN Years",), ("45d Years",), ("Infinity Years",), ("45.5  Years",)], "a string")
    assert [r[0] for r in frame.select(text.split_at_last_space("a")[0]).collect()] == [None, None, None, 45.5]


def test_the_null_control_is_matched_once(spark):
    rows = [(t, p, 1, 0.5) for t, p in ((1, 10), (2, 11), (3, 12))] + [(t, None, 0, 0.5) for t in (1, 2, 3)]
    scored = spark.createDataFrame(rows, "time0 int, PERSON_ID long, treat int, score double")
    caliper = spark.createDataFrame([(1.0,)], "caliper double")
    pairs = matching.rolling_match(scored, caliper, lambda df: df.cache())
    assert [(r.treat_id, r.control_id) for r in pairs.collect()] == [(10, None)]
    after = {(r.stage, r.treat): r.n_matched for r in matching.balance(scored, pairs, ["score"]).collect()}
    assert after["before", 0] == after["after", 0] == 1


def test_a_comparison_without_people_has_a_row(spark):
    nobody = spark.createDataFrame([], "age double, g string")
    assert [tuple(r) for r in stats.welch_t_test(nobody, ["age"], "g").collect()] == [("age", None, None, None)]


def test_quoted_text_survives_a_csv_round_trip(spark, scratch):
    rows = [("a,b", 'say "x"'), ("two\nlines", "101")]
    files.write_csv(spark.createDataFrame(rows, "a string, b string"), f"{scratch}/t")
    assert sorted(tuple(r) for r in files.read_csv_null_tokens(spark, f"{scratch}/t", multi_line=True).collect()) == sorted(rows)
