import datetime as dt

from pyspark.sql import functions as F

from testtrail import config
from testtrail.operators import patterns as P
from testtrail.operators import stats as S
from testtrail.plans import report


def _typed(spark, rows):
    schema = "src_order long, ENCNTR_ID long, DATE_COLLECTED timestamp, RESULT_num int, ASSAY_num int"
    return spark.createDataFrame(rows, schema)


def test_sequences_null_runs_order_and_copies(spark):
    t = dt.datetime(2020, 5, 1)
    rows = [
        # encounter 1: 1, null, null, 1 -> 1NANA1
        (1, 1, t, 1, 1), (2, 1, t + dt.timedelta(days=1), None, 1), (3, 1, t + dt.timedelta(days=2), None, None),
        (4, 1, t + dt.timedelta(days=3), 1, 1),
        # encounter 2: a positive without a time sorts last: 0, 0, then 1 -> 01; one line delivered twice
        (5, 2, None, 1, 2), (6, 2, t, 0, 2), (7, 2, t + dt.timedelta(hours=1), 0, 2), (7, 2, t + dt.timedelta(hours=1), 0, 2),
        # null encounter is one entity
        (8, None, t, 0, 3), (9, None, t + dt.timedelta(days=1), 1, 3),
    ]
    for seconds in (10**11, 86_400, 3_600):
        seqs = P.entity_sequences(_typed(spark, rows), "ENCNTR_ID", {"PCR_seq": "RESULT_num", "ASSAY_seq": "ASSAY_num"},
                                  slice_seconds=seconds)
        got = {r[0]: (r[1], r[2], r[3]) for r in seqs.select("ENCNTR_ID", "PCR_seq", "ASSAY_seq", "n_tests").collect()}
        assert got == {1: ("1NANA1", "1NA1", 4), 2: ("01", "2", 3), None: ("01", "3", 2)}, seconds


def test_sequence_frequency_shares(spark):
    seqs = spark.createDataFrame(
        [("01", "1", 3), ("01", "1", 5), ("1", "1", 3), ("10", "12", 4), ("10", "12", 2)],
        "PCR_seq string, ASSAY_seq string, n_tests long",
    )
    overall = {r[0]: (r[1], r[2]) for r in P.sequence_frequency(seqs, []).collect()}
    assert overall == {"01": (2, "50.00%"), "1": (1, "25.00%"), "10": (1, "25.00%")}
    by = {(r[0], r[1]): (r[2], r[3]) for r in P.sequence_frequency(seqs, ["ASSAY_seq"]).collect()}
    assert by == {("1", "01"): (2, "66.67%"), ("1", "1"): (1, "33.33%"), ("12", "10"): (1, "100.00%")}


def test_run_patterns(spark):
    runs = spark.createDataFrame(
        [(1, 1, 1, 1), (1, 2, 0, 1), (1, 3, 1, 1), (1, 4, 0, 3), (1, 5, 1, 1),
         (2, 1, 1, 2), (3, 1, 1, 1), (3, 2, 0, 2)],
        "pid long, run_no long, value int, length long",
    )
    got = {r[0]: tuple(r[1:]) for r in P.run_patterns(runs, ["pid"]).collect()}
    assert got[1] == ("1;1", "1,x,1", "{1:1} {0:1} {1:1} {0:≥2} {1:1}", "{1:1} x {1:1}")
    assert got[2] == ("1;1", "1,1", "{1:≥2}", "{1:≥2}")
    assert got[3] == ("1;0", "1,0", "{1:1} {0:≥2}", "{1:1} {0:≥2}")


def test_welch_t_test(spark):
    rows = [("Abnormal", float(x)) for x in [1, 2, 3, 4, 5]] + [("Normal", float(x)) for x in [2, 4, 6, 8, 10]]
    df = spark.createDataFrame(rows, "g string, age double")
    r = S.welch_t_test(df, ["age"], "g").collect()[0]
    assert abs(r["t"] - (-1.897367)) < 1e-6
    assert abs(r["df"] - 5.882353) < 1e-6
    assert abs(r["p_value"] - 0.107531) < 1e-6


def test_chi_square_with_and_without_yates(spark):
    counts = spark.createDataFrame(
        [("v", "a", "Abnormal", 10), ("v", "a", "Normal", 20), ("v", "b", "Abnormal", 30), ("v", "b", "Normal", 40)],
        "variable string, level string, grp string, n long",
    )
    y = S.chi_square_test(counts).collect()[0]
    assert abs(y["statistic"] - 0.446429) < 1e-6 and y["dof"] == 1 and abs(y["p_value"] - 0.504036) < 1e-6
    n = S.chi_square_test(counts, yates=False).collect()[0]
    assert abs(n["statistic"] - 0.793651) < 1e-6 and abs(n["p_value"] - 0.372998) < 1e-6


def test_categorical_counts_include_empty_cells(spark):
    df = spark.createDataFrame(
        [("Abnormal", "Yes"), ("Abnormal", "No"), ("Normal", "No"), ("Normal", None), (None, "yes")],
        "g string, DM string",
    )
    got = {(r[1], r[2]): (r[3], r[4]) for r in S.categorical_counts(df, ["DM"], "g").collect()}
    assert got == {("Yes", "Abnormal"): (1, 50.0), ("No", "Abnormal"): (1, 50.0),
                   ("Yes", "Normal"): (0, 0.0), ("No", "Normal"): (1, 100.0)}


def test_wilson_interval(spark):
    df = spark.createDataFrame([("Abnormal",)] * 30 + [("Normal",)] * 70, "p string")
    r = S.prevalence(df, "p").collect()[0]
    assert (r["n"], r["n_abnormal"]) == (100, 30)
    assert abs(r["lower"] - 0.218949) < 1e-6 and abs(r["upper"] - 0.395849) < 1e-6
    w = S.prevalence(df, "p", method="wald").collect()[0]
    assert abs(w["lower"] - 0.210183) < 1e-6 and abs(w["upper"] - 0.389817) < 1e-6
    z90 = S.prevalence(df, "p", method="wald", confidence=0.9).collect()[0]
    assert abs(z90["upper"] - (0.3 + 1.644854 * 0.0458258)) < 1e-6


def test_comparison_table_cells_and_display_names(spark):
    # Five invented people; the last is abnormal only under the liberal rule.
    people = [("Abnormal", "Abnormal", 50.0, "Yes"), ("Abnormal", "Abnormal", 60.0, "No"), ("Normal", "Normal", 40.0, "Yes"),
              ("Normal", "Normal", 44.0, "Yes"), ("Abnormal", "Normal", 70.0, "No")]
    cov = spark.createDataFrame(people, "patterns1 string, patterns2 string, age double, HTN string")
    others = [v for v in config.CATEGORICAL_VARIABLES if v != "HTN"]
    cov = cov.withColumns({v: F.lit("0") for v in others})
    table = report.comparison_table_from(cov, {"HTN": "Hypertension"}).collect()
    cells = {(r["comparison"], r["variable"], r["level"]): (r["Abnormal"], r["Normal"]) for r in table}
    assert cells["liberal", "age", "mean (SD)"] == ("60.00 (10.00)", "42.00 (2.83)")
    assert cells["conservative", "age", "mean (SD)"] == ("55.00 (7.07)", "42.00 (2.83)")
    assert cells["liberal", "Hypertension", "Yes"] == ("1 (33.3%)", "2 (100.0%)")
    assert cells["conservative", "Hypertension", "Yes"] == ("1 (50.0%)", "2 (100.0%)")
    assert not any(r["variable"] == "HTN" for r in table)
