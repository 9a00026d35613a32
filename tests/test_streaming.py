"""Streaming ingest and incremental index upkeep give what one batch run over the same records gives."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from testtrail.operators import cleaning
from testtrail.sources import tables
from testtrail.streaming import index, ingest

DAY = dt.datetime(2021, 3, 1)


def _records():
    """Made-up raw records: (src_order, file, person, encounter, collected, result, assay, received day).

    Person 1 turns positive again after two negatives; person 2's earliest test is
    delivered late and moves the first positive; a null person and a person with a
    junk time are included; record 3 is delivered twice in two files.
    """
    pcr = "CoViD19 RT-PCR"
    pos, neg = "2019-nCoV DETECTED", "Not Detected"
    return [
        (1, "a_1.csv", 1, 10, "3/1/2020 8:00:00", pos, pcr, 0),
        (2, "a_1.csv", 1, 10, "3/3/2020 8:00:00", neg, pcr, 0),
        (3, "a_1.csv", 1, 11, "3/5/2020 9:30", neg, pcr, 1),
        (3, "a_1.csv", 1, 11, "3/5/2020 9:30", neg, pcr, 2),
        (4, "a_1.csv", 1, 11, "3/9/2020 10:15:00", pos, pcr, 2),
        (5, "b_2.csv", 2, 20, "4/2/2020 7:00:00", neg, pcr, 0),
        (6, "b_2.csv", 2, 20, "4/4/2020 7:00:00", pos, pcr, 1),
        (7, "b_2.csv", 2, 21, "4/6/2020 7:00:00", neg, pcr, 1),
        (8, "b_2.csv", 2, 21, "4/8/2020 7:00:00", neg, pcr, 2),
        (9, "b_2.csv", 2, 21, "4/1/2020 7:00:00", " 2019-nCoV DETECTED ", pcr, 3),
        (10, "c_3.csv", None, None, "5/1/2020 1:00:00", pos, pcr, 0),
        (11, "c_3.csv", None, None, "5/2/2020 1:00:00", neg, pcr, 1),
        (12, "c_3.csv", None, None, "5/3/2020 1:00:00", pos, pcr, 3),
        (13, "c_3.csv", 3, 30, "13/45/2020 1:00", pos, pcr, 0),
        (14, "extract.csv", 3, 30, "6/1/2020 1:00:00", pos, "NA", 2),
    ]


def _raw(spark, records):
    rows = [
        (s, f, p, e, t, t, t, r, a, DAY + dt.timedelta(days=d))
        for (s, f, p, e, t, r, a, d) in records
    ]
    return spark.createDataFrame(rows, tables.LAB_TESTS_SCHEMA)


def _landing(spark, records, root):
    """One Parquet file per arrival day, as records land."""
    landing = os.path.join(root, "landing")
    for d in sorted({r[-1] for r in records}):
        _raw(spark, [r for r in records if r[-1] == d]).coalesce(1).write.parquet(os.path.join(landing, f"day={d}"))
    return landing


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_streaming_ingest_equals_batch_typing(spark):
    root = tempfile.mkdtemp(prefix="testtrail-stream-")
    records = _records()
    landing = _landing(spark, records, root)
    out = os.path.join(root, "out")
    ingest.run_ingest(spark, landing, out, os.path.join(root, "progress"), max_files_per_trigger=1)
    # A second run finds nothing new and changes nothing.
    ingest.run_ingest(spark, landing, out, os.path.join(root, "progress"), max_files_per_trigger=1)
    cols = ["src_order", "PERSON_ID", "DATE_COLLECTED", "RESULT", "ASSAY", "RESULT_num", "ASSAY_num", "part"]
    batch_typed = tables.distinct_source_lines(tables.type_lab_tests(_raw(spark, records)))
    got = _bag(ingest.read_typed(spark, out), cols)
    assert got == _bag(batch_typed, cols)
    assert sum(got.values()) == len({r[0] for r in records})
    rejected_cols = ["src_order", "reason"]
    batch_rejected = cleaning.rejected_tests(tables.type_lab_tests(_raw(spark, records), keep_raw_time=True))
    assert _bag(ingest.read_rejected(spark, out), rejected_cols) == _bag(
        tables.distinct_source_lines(batch_rejected), rejected_cols,
    )


def test_daily_index_merge_equals_batch_index(spark):
    root = tempfile.mkdtemp(prefix="testtrail-index-")
    records = _records()
    raw = _raw(spark, records)
    table = os.path.join(root, "index")
    for d in sorted({r[-1] for r in records}):
        assert index.merge_through_day(spark, raw, table, (DAY + dt.timedelta(days=d)).date(), n_buckets=4)
    assert not index.merge_through_day(spark, raw, table, DAY.date(), n_buckets=4)
    batch = index.index_rows(tables.type_lab_tests(raw))
    got = index.read_index(spark, table)
    assert _bag(got, index.INDEX_COLUMNS) == _bag(batch, index.INDEX_COLUMNS)
    # The late positive of person 2 moved the first positive to 4/1.
    p2 = got.filter(F.col("PERSON_ID") == 2).collect()
    assert len(p2) == 1 and p2[0]["src_order"] == 9 and p2[0]["flag_seq"] == "1010"


def test_merges_read_only_the_buckets_of_touched_people(spark):
    root = tempfile.mkdtemp(prefix="testtrail-index-")
    raw, table = _raw(spark, _records()), os.path.join(root, "index")
    for d in range(4):
        index.merge_through_day(spark, raw, table, (DAY + dt.timedelta(days=d)).date(), n_buckets=16)
    everyone = ingest.read_tests(spark, f"{table}_tests")
    assert everyone.count() == len(_records())
    buckets = index.touched_buckets(everyone.filter("PERSON_ID = 2"), 16)
    some = ingest.read_tests(spark, f"{table}_tests", buckets)
    assert len(buckets) == 1 and some.filter("PERSON_ID = 2").count() == 5
    assert "PartitionFilters: [isnotnull(_bucket" in some._jdf.queryExecution().executedPlan().toString()


def test_index_follows_a_stream_that_stops_and_goes_on(spark):
    root = tempfile.mkdtemp(prefix="testtrail-stream-")
    records = _records()
    out, table, progress = (os.path.join(root, x) for x in ("out", "index", "progress"))
    for until in (1, 3):
        landing = _landing(spark, [r for r in records if until - 2 < r[-1] <= until], root)
        ingest.run_ingest(spark, landing, out, progress, max_files_per_trigger=1, on_batch=index.index_batch_hook(spark, out, table))
        batch = index.index_rows(tables.type_lab_tests(_raw(spark, [r for r in records if r[-1] <= until])))
        assert _bag(index.read_index(spark, table), index.INDEX_COLUMNS) == _bag(batch, index.INDEX_COLUMNS)


def test_last_person_of_a_bucket_leaves_the_index(spark):
    """A late record of the same time replaces the only positive of a made-up person."""
    table = os.path.join(tempfile.mkdtemp(prefix="testtrail-index-"), "index")
    pcr, neg = "CoViD19 RT-PCR", "Not Detected"
    records = [
        (2, "a_1.csv", 1, 10, "3/1/2020 8:00:00", "2019-nCoV DETECTED", pcr, 0),
        (3, "a_1.csv", 1, 10, "3/3/2020 8:00:00", neg, pcr, 0),
        (4, "a_1.csv", 1, 10, "3/5/2020 8:00:00", neg, pcr, 0),
        (1, "a_1.csv", 1, 10, "3/1/2020 8:00:00", neg, pcr, 1),
    ]
    raw = _raw(spark, records)
    index.merge_through_day(spark, raw, table, DAY.date(), n_buckets=4)
    assert index.read_index(spark, table).count() == 1
    index.merge_through_day(spark, raw, table, (DAY + dt.timedelta(days=1)).date(), n_buckets=4)
    assert index.index_rows(tables.type_lab_tests(raw)).count() == 0
    assert index.read_index(spark, table).count() == 0


def test_keys_of_seen_records_are_kept_on_disk(spark):
    root = tempfile.mkdtemp(prefix="testtrail-stream-")
    before = dict(spark.conf.getAll)
    progress = os.path.join(root, "progress")
    ingest.run_ingest(spark, _landing(spark, _records(), root), os.path.join(root, "out"), progress)
    assert dict(spark.conf.getAll) == before
    kept = [f for _, _, files in os.walk(os.path.join(progress, "state")) for f in files]
    assert any(f.endswith((".changelog", ".zip")) for f in kept) and not any(f.endswith(".delta") for f in kept)


def test_a_batch_is_computed_once_and_not_kept_in_memory(spark):
    """A hook gets the batch as it was stored; a batch without rows, and one that comes again, are fine too."""
    out = tempfile.mkdtemp()
    passes = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            passes.add(b.num_rows)
            yield b

    typed = tables.type_lab_tests(_raw(spark, [r for r in _records() if r[-1] == 0]), keep_raw_time=True)
    batch = typed.mapInArrow(counted, typed.schema)
    seen = []
    write = ingest.batch_writer(out, lambda b, n: seen.append((n, b.storageLevel.useMemory, sorted(r["src_order"] for r in b.collect()))))
    write(batch.filter("src_order < 0"), 0)
    passes.value = 0
    write(batch, 1)
    assert passes.value == 5
    write(batch, 1)
    assert seen == [(0, False, []), (1, False, [1, 2, 5, 10, 13]), (1, False, [1, 2, 5, 10, 13])]
    assert [tuple(r) for r in ingest.read_rejected(spark, out).select("src_order", "reason", "DATE_COLLECTED_raw").collect()] == [(13, "time", "13/45/2020 1:00")]
    assert "DATE_COLLECTED_raw" not in ingest.read_typed(spark, out).columns
