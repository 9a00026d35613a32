"""Continuous ingest of test records into the typed test table.

Records arrive as Parquet files in a landing folder, in any order and with
re-delivered copies (equal ``src_order``). A Structured Streaming query types
each record, drops copies across all batches with a state-store de-duplication
on ``src_order``, and writes each micro-batch through ``foreachBatch``:

* typed rows go to ``<out>/typed/_bucket=<bucket of the person>/_batch=<id>``, so that
  the tests of a few people can be read without those of all others;
* rows failing the validity rule also go to ``<out>/rejected/_batch=<id>``
  with the first reason.

A batch passes through the de-duplication once, as its typed rows are written; what else
needs its rows reads them back from there.

Each batch replaces exactly its own partitions (dynamic partition overwrite),
so a batch replayed after a failure or a restart rewrites the same rows and
never duplicates them. Progress and de-duplication state live in the
checkpoint folder; no lateness limit applies, so no late record is dropped.
The de-duplication state holds one key per distinct source line, so it is kept in
RocksDB, on disk, unless the session names another state store.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from testtrail.operators import cleaning
from testtrail.sources import tables

BATCH, BUCKET = "_batch", "_bucket"
N_BUCKETS = 64
RAW_TIME = "DATE_COLLECTED_raw"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def person_bucket(n_buckets: int = N_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col("PERSON_ID")), F.lit(n_buckets)).cast("int")


def write_tests(typed: DataFrame, path: str, batch: int, n_buckets: int = N_BUCKETS) -> None:
    """Store typed tests by bucket of the person and batch; the same batch again replaces itself."""
    by_bucket = typed.withColumns({BUCKET: person_bucket(n_buckets), BATCH: F.lit(batch).cast("long")}).repartition(BUCKET)
    by_bucket.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET, BATCH).parquet(path)


def read_tests(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """Stored typed tests, of the given buckets only or of all."""
    tests = spark.read.parquet(path)
    if buckets is not None:
        tests = tests.filter(F.col(BUCKET).isin(buckets))
    return tests.drop(BATCH, BUCKET, RAW_TIME)


def typed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed, de-duplicated stream of test records landing as Parquet files."""
    reader = spark.readStream.schema(tables.LAB_TESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing_dir)
    return tables.type_lab_tests(raw, keep_raw_time=True).dropDuplicates(["src_order"])


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH).parquet(path)
    )


def batch_writer(out_dir: str, on_batch=None):
    """The ``foreachBatch`` function: idempotent writes of typed and rejected rows per batch."""
    typed_path = os.path.join(out_dir, "typed")
    rejected_path = os.path.join(out_dir, "rejected")

    def write(batch: DataFrame, batch_id: int) -> None:
        # only rejected rows are published with the time as it was delivered
        raw_time = F.when(cleaning.rejection_reason().isNotNull(), F.col(RAW_TIME))
        write_tests(batch.withColumn(RAW_TIME, raw_time), typed_path, batch_id)
        stored_schema = T.StructType([*batch.schema.fields, T.StructField(BUCKET, T.IntegerType()), T.StructField(BATCH, T.LongType())])
        stored = batch.sparkSession.read.schema(stored_schema).parquet(typed_path).filter(F.col(BATCH) == batch_id).select(*batch.columns)
        rejected = cleaning.rejected_tests(stored).select("src_order", "PERSON_ID", "reason", "RESULT", "ASSAY", RAW_TIME)
        _write_partition(rejected, rejected_path, batch_id)
        if on_batch is not None:
            on_batch(stored, batch_id)

    return write


def run_ingest(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, on_batch=None,
) -> None:
    """Process everything that has landed, then stop (``availableNow``); call again to resume."""
    writer = (
        typed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(batch_writer(out_dir, on_batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    # A query takes its settings from the session as it starts; afterwards the session is as before.
    own = {} if next(iter(STATE_STORE)) in spark.conf.getAll else {k: v for k, v in STATE_STORE.items() if k not in spark.conf.getAll}
    for name, value in own.items():
        spark.conf.set(name, value)
    try:
        query = writer.start()
    finally:
        for name in own:
            spark.conf.unset(name)
    query.awaitTermination()


def read_typed(spark: SparkSession, out_dir: str, buckets: list[int] | None = None) -> DataFrame:
    return read_tests(spark, os.path.join(out_dir, "typed"), buckets)


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "rejected")).drop(BATCH)
