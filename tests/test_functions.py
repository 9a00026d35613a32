import datetime as dt

from pyspark.sql import functions as F

from testtrail.functions import formatting, recode, text


def _one(spark, expr, rows, schema="s string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_parse_collection_time(spark):
    vals = [
        ("3/5/2020 7:05:09",), ("3/5/2020 7:05",), (" 12/31/2021 23:59:59 ",), ("2/30/2020 1:00:00",),
        ("13/1/2020 1:00",), ("2020-03-05T07:05:09",), ("0/0/0000 0:00",), ("NA",), ("",), (None,),
        ("3/5/2020 24:00:00",), ("3/5/2020 7:5:09",), ("03/05/2020 07:05:09",), ("3/5/2020 7:05:60",),
    ]
    got = _one(spark, recode.parse_collection_time("s"), vals)
    assert got[0] == dt.datetime(2020, 3, 5, 7, 5, 9)
    assert got[1] == dt.datetime(2020, 3, 5, 7, 5, 0)
    assert got[2] == dt.datetime(2021, 12, 31, 23, 59, 59)
    assert got[3:12] == [None] * 9
    assert got[12] == dt.datetime(2020, 3, 5, 7, 5, 9)
    assert got[13] is None


def test_parse_is_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _one(spark, F.unix_seconds(recode.parse_collection_time("s")), [("1/1/1970 0:00:10",)])
        assert got == [10]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_result_and_assay_codes(spark):
    vals = [("2019-nCoV NOT DETECTED",), ("NEG",), ("Not Detected",), ("2019-nCoV DETECTED",),
            ("Presumptive Positive",), ("Presumptive POSITIVE",), ("2019-nCoV detected",), ("not detected",),
            (None,), ("Invalid",)]
    strict = _one(spark, recode.recode_result_strict("s"), vals)
    inclusive = _one(spark, recode.recode_result_inclusive("s"), vals)
    assert strict == [0, 0, 0, 1, None, None, None, None, None, None]
    assert inclusive == [0, 0, 0, 1, 1, 1, None, None, None, None]
    assays = _one(spark, recode.recode_assay("s"), [("CoViD19 RT-PCR",), ("CoVID-19 Rapid PCR",),
                                                    ("MDx MERS Coronavirus RT-PCR",), ("covid19 rt-pcr",), (None,)])
    assert assays == [1, 2, 3, None, None]


def test_digits_and_part_files(spark):
    names = [("t_1.csv",), ("c19_2.csv",), ("t_10.csv",), ("r_2020.csv",), (" x_3.csv ",), ("x_3.CSV",)]
    assert _one(spark, recode.digits_only("s"), names)[:4] == ["1", "192", "10", "2020"]
    assert _one(spark, recode.is_part_file("s"), names) == [True, True, False, False, True, False]


def test_split_age_and_numbers(spark):
    rows = [("18 Years",), ("240 Months",), ("45",), ("45 years",), ("45  Years",), ("Unknown",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    age, unit = text.split_at_last_space("s")
    got = [(r[0], r[1]) for r in df.select(age, unit).collect()]
    assert got == [(18.0, "Years"), (240.0, "Months"), (None, None), (45.0, "years"), (45.0, "Years"),
                   (None, None), (None, None)]
    nums = _one(spark, text.extract_number("s"), [("80.5 kg",), ("5 kg",), ("0 cm",), ("200 cm",), ("5 ft 7 in",), (None,)])
    assert nums == [80.5, None, None, 200.0, None, None]


def test_half_even_formatting(spark):
    df = spark.createDataFrame([(1, 8), (1, 32), (1, 3), (2, 3), (0, 5), (5, 0), (1234, 10000)], "n long, t long")
    pct = [r[0] for r in df.select(formatting.format_percent("n", "t")).collect()]
    cp = [r[0] for r in df.select(formatting.format_count_percent("n", "t")).collect()]
    assert pct[:5] == ["12.50%", "3.12%", "33.33%", "66.67%", "0.00%"]
    assert pct[5] is None
    assert cp[0] == "1 (12%)" and cp[1] == "1 (3%)" and cp[6] == "1,234 (12%)"
