import itertools

from pyspark.sql import functions as F

from testtrail.operators import history as H
from testtrail.operators import entity as E
from tests.helpers import valid_rows


def model(results):
    """Plain run-length model of an anchored history."""
    if 1 not in results:
        return None
    a = results[results.index(1):]
    runs = [[a[0], 1]]
    for v in a[1:]:
        if v == runs[-1][0]:
            runs[-1][1] += 1
        else:
            runs.append([v, 1])
    sig = "".join(str(v) for v, _ in runs)
    liberal = "Normal" if sig in ("1", "10") else "Abnormal"
    cons = "Normal"
    for i in range(1, len(runs) - 1):
        if runs[i][0] == 0 and runs[i][1] >= 2:
            cons = "Abnormal"
    gaps = []
    pos = 0
    starts = []
    for v, n in runs:
        starts.append((v, pos))
        pos += n
    for i in range(2, len(starts), 2):
        gaps.append(float(starts[i][1] - starts[i - 1][1]))
    return sig, liberal, cons, len(a), gaps


def all_sequences(max_len):
    out = {}
    pid = 1
    for n in range(1, max_len + 1):
        for seq in itertools.product([0, 1], repeat=n):
            out[pid] = list(seq)
            pid += 1
    return out


ONE_SLICE = 10**11
DAY = 86_400
COLUMNS = ["PERSON_ID", "flag_seq", "patterns", "patterns2", "n_anchored", "diff_max", "diff_min"]


def _labels(spark, seqs, slice_seconds):
    valid = valid_rows(spark, seqs)
    hist = H.histories(valid, slice_seconds=slice_seconds)
    first = H.first_positives(valid, slice_seconds=slice_seconds).select("src_order", *COLUMNS).collect()
    by_row = hist.filter("_anch and flag = 1 and RESULT_num = 1").select("src_order", *COLUMNS).collect()
    assert sorted(first) == sorted(by_row)
    labels = {r[1]: tuple(r[2:]) for r in first}
    gaps = {}
    for r in H.spells(hist).select("PERSON_ID", "spell_no", "gap_days").collect():
        gaps.setdefault(r[0], []).append((r[1], r[2]))
    return labels, {k: [g for _, g in sorted(v)] for k, v in gaps.items()}


def test_exhaustive_short_histories(spark):
    seqs = all_sequences(7)
    for slice_seconds in (ONE_SLICE, 2 * DAY, 3 * DAY, 3_600):
        labels, gaps = _labels(spark, seqs, slice_seconds)
        for pid, seq in seqs.items():
            m = model(seq)
            if m is None:
                assert pid not in labels
                continue
            sig, lib, cons, n, g = m
            extremes = (max(g), min(g)) if g else (None, None)
            assert labels[pid] == (sig, lib, cons, n, *extremes), (seq, slice_seconds)
            assert gaps.get(pid, []) == g, (seq, slice_seconds)


def test_conservative_implies_liberal(spark):
    labels, _ = _labels(spark, all_sequences(6), DAY)
    for _, lib, cons, *_ in labels.values():
        if cons == "Abnormal":
            assert lib == "Abnormal"


def test_dedup_keeps_first_in_file_order(spark):
    # Person 1: a negative then a positive at the same time; person 2: the reverse.
    df = valid_rows(spark, {1: [0], 2: [1]})
    extra = valid_rows(spark, {1: [1], 2: [0]}).withColumn("src_order", F.col("src_order") + 100)
    kept = {r[0]: r[1] for r in H.first_per_time(df.unionByName(extra)).select("PERSON_ID", "RESULT_num").collect()}
    assert kept == {1: 0, 2: 1}


def test_null_person_is_one_entity(spark):
    valid = valid_rows(spark, {None: [1, 0, 1], 5: [1, 1]})
    got = {r[0]: r[1] for r in H.first_positives(valid).select("PERSON_ID", "flag_seq").collect()}
    assert got == {None: "101", 5: "1"}


def test_gap_from_first_negative(spark):
    # Positive Mar 1, negatives Mar 2 00:00 and Mar 3, positive Mar 4 12:00 -> 2.5 days.
    import datetime as dt
    from tests.helpers import VALID_SCHEMA
    rows = [
        (1, 7, 70, dt.datetime(2020, 3, 1, 8), 1, 1, "1"),
        (2, 7, 70, dt.datetime(2020, 3, 2, 0), 0, 1, "1"),
        (3, 7, 70, dt.datetime(2020, 3, 3, 0), 0, 1, "1"),
        (4, 7, 70, dt.datetime(2020, 3, 4, 12), 1, 1, "1"),
    ]
    hist = H.histories(spark.createDataFrame(rows, VALID_SCHEMA))
    assert [r[0] for r in H.spells(hist).select("gap_days").collect()] == [2.5]


def test_slices_of_any_width_agree(spark):
    seq = [0, 1, 0, 0, 1, 1, 0, 1, 0, 0, 0, 1, 1, 1, 0, 1] * 4
    valid = valid_rows(spark, {1: seq, 2: [0, 1, 0]}, step_hours=5)
    columns = ["src_order", "flag", "_pos", "_prev", "_anch", "_start", "run_no", "_spell_start", *H.LABELS]
    expected = None
    for slice_seconds in (ONE_SLICE, 3 * DAY, DAY, 3_600):
        hist = H.histories(valid, slice_seconds=slice_seconds)
        rows = hist.select(columns).orderBy("src_order").collect()
        expected = expected or rows
        assert rows == expected
        runs = H.runs(hist).filter(~F.col(E.KN) & (F.col(E.KV) == 1)).orderBy("run_no").select("value", "length").collect()
        assert [tuple(r) for r in runs][:3] == [(1, 1), (0, 2), (1, 2)]


def test_stray_dates_and_missing_times_leave_slices_balanced(spark):
    rows = spark.range(250_000).select(
        F.col("id").alias("src_order"), F.lit(1).alias("PERSON_ID"),
        F.when(F.col("id") == 0, F.lit("1900-01-01").cast("timestamp"))
        .when(F.col("id") < 50_000, F.timestamp_seconds(1_600_000_000 + F.col("id") * 60)).alias("DATE_COLLECTED"),
    )
    sizes = E.sliced(rows, "PERSON_ID", "DATE_COLLECTED", "src_order").groupBy(E.SLICE).count()
    by_time = {r[0]: r[1] for r in sizes.collect()}
    dated = [n for s, n in by_time.items() if s < 1 << 50]
    assert sum(by_time.values()) == 250_000
    assert max(dated) == 60 and len(dated) > 800
    assert max(by_time.values()) <= E.LINES_PER_SLICE


def test_signatures_of_any_length(spark):
    lengths = [0, 1, 2, 3, 1023, 1024, 1025, 1026, 5001]
    rows = spark.createDataFrame([(n,) for n in lengths], "n long").select("n", H.signature_from_runs(F.col("n"))).collect()
    assert dict(map(tuple, rows)) == {n: ("10" * n)[:n] or None for n in lengths}


def test_signatures_are_made_after_slices_are_joined(spark):
    hist = H.histories(valid_rows(spark, {1: [1, 0, 1], 2: [0, 1]}))
    lines = hist._jdf.queryExecution().optimizedPlan().toString().splitlines()
    made = [i for i, line in enumerate(lines) if "AS flag_seq" in line]
    assert made and max(made) < min(i for i, line in enumerate(lines) if "Join" in line)


def test_slices_are_summed_in_sorted_order(spark):
    first = H.first_positives(valid_rows(spark, {1: [1, 0, 1], 2: [0, 1]})).select("src_order", "flag_seq", "diff_max")
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_only_slices_with_positives_or_changes_carry_their_details(spark):
    rows = H._counted_in_slices(H.first_per_time(valid_rows(spark, {1: [0, 1, 0]})))
    slices = H._slice_summary(rows, 2, ["src_order"]).select("_r1", "_first", "_inner").collect()
    assert sorted((r["_r1"], r["_first"] is None, r["_inner"] is None) for r in slices) == [(0, True, True), (0, True, True), (1, False, True)]
