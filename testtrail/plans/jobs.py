"""Runnable jobs that write their published tables.

Each ``run_*`` function reads the raw tables from ``data_dir`` and writes its
outputs under ``out_dir`` (Parquet by default, or CSV). Where a later output is
derived from an earlier one (the index table from the long table, the cohort
from the index table), the earlier one is read back from what was written, so
nothing is computed twice and a failed later step restarts from the files.

Command line::

    python -m testtrail.plans.jobs cohort /data/extracts /data/out
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from testtrail.plans import exploration, matching, report, repositivity, taxonomy
from testtrail.session import materialize
from testtrail.sources import files


def _write(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        files.write_csv(df, path)
    else:
        df.write.mode("overwrite").parquet(path)


def _read(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """A written table with its own types: signatures such as ``101`` stay text."""
    if fmt == "csv":
        return spark.read.options(**files.quoted(multi_line=True)).option("nullValue", "NA").schema(schema).csv(path)
    return spark.read.parquet(path)


def run_repositive_cohort(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Long table, index table, adult cohort and the audit of adults without tests."""
    paths = {n: os.path.join(out_dir, n) for n in ("long_table", "index_table", "cohort", "adults_without_tests")}
    rows = repositivity.repositive_long_table(spark, data_dir)
    _write(rows, paths["long_table"], fmt)
    long = _read(spark, paths["long_table"], fmt, rows.schema)
    index = repositivity.index_from_long(long).select(*repositivity.LONG_COLUMNS)
    _write(index, paths["index_table"], fmt)
    index_back = _read(spark, paths["index_table"], fmt, index.schema)
    cohort = repositivity.cohort_from(index_back, repositivity._adults(spark, data_dir))
    # File sinks reject column names that differ only in case (AGE, age) in a
    # case-insensitive session, so the written cohort names the parsed age age_years.
    _write(cohort.withColumnRenamed("age_num", "age_years"), paths["cohort"], fmt)
    _write(repositivity.adults_without_tests(spark, data_dir), paths["adults_without_tests"], fmt)
    return paths


def run_repositive_gaps(spark: SparkSession, data_dir: str, out_dir: str, key: str = "PERSON_ID",
                        fmt: str = "parquet") -> dict[str, str]:
    """Long and index tables of abnormal histories with gap extremes, by person or encounter."""
    paths = {n: os.path.join(out_dir, n) for n in ("long_table", "index_table")}
    long = repositivity.gaps_long_table(spark, data_dir, key)
    cols = [key, "ENCNTR_ID" if key == "PERSON_ID" else "PERSON_ID", *repositivity.GAP_COLUMNS]
    long = long.select(*cols)
    _write(long, paths["long_table"], fmt)
    back = _read(spark, paths["long_table"], fmt, long.schema)
    _write(back.filter("flag = 1 AND RESULT_num = 1"), paths["index_table"], fmt)
    return paths


def run_sequence_report(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """The four sequence tables, published as ``<coding>/PCR_All`` and ``<coding>/PCR_By_ASSAY``."""
    tables = exploration.sequence_tables(materialize(exploration._encounter_sequences(spark, data_dir)))
    files.write_named_tables(tables, out_dir, fmt)
    return {n: os.path.join(out_dir, n) for n in tables}


def run_pattern_taxonomy(spark: SparkSession, data_dir: str, out_dir: str, total: int | None = None,
                         fmt: str = "parquet") -> dict[str, str]:
    """The pattern tables ``Summary`` and ``All``."""
    tables = taxonomy.pattern_tables(spark, data_dir, total)
    files.write_named_tables(tables, out_dir, fmt)
    return {n: os.path.join(out_dir, n) for n in tables}


def run_cohort_report(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Covariates, prevalences and the comparison tables."""
    tables = report.report_tables(spark, data_dir)
    files.write_named_tables(tables, out_dir, fmt)
    return {n: os.path.join(out_dir, n) for n in tables}


def run_matching(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Person-day panel, its period audit, the risk set with scores, matched pairs and balance."""
    paths = {n: os.path.join(out_dir, n) for n in ("panel", "panel_period_audit", "scored_risk_set", "pairs", "balance")}
    _write(matching.person_day_panel(spark, data_dir), paths["panel"], fmt)
    _write(matching.panel_period_audit(spark, data_dir), paths["panel_period_audit"], fmt)
    _write(matching.propensity_scores(spark, data_dir), paths["scored_risk_set"], fmt)
    _write(matching.matched_cohort(spark, data_dir), paths["pairs"], fmt)
    _write(matching.match_balance(spark, data_dir), paths["balance"], fmt)
    return paths


JOBS = {
    "cohort": run_repositive_cohort,
    "gaps": run_repositive_gaps,
    "sequences": run_sequence_report,
    "patterns": run_pattern_taxonomy,
    "report": run_cohort_report,
    "matching": run_matching,
}


def main(argv: list[str] | None = None) -> None:
    from testtrail.session import configure

    parser = argparse.ArgumentParser(description="Run a testtrail job and write its tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.getOrCreate())
    for name, path in JOBS[args.job](spark, args.data_dir, args.out_dir, fmt=args.format).items():
        print(name, path)


if __name__ == "__main__":
    main()
