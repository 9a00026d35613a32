"""CSV sources and sinks for extracts delivered as files.

* :func:`read_typed_csv`: a headed CSV read as text, trimmed, with ``NA`` and
  empty fields null and chosen columns parsed as UTC timestamps;
* :func:`read_inferred_csv`: a headed CSV with every type inferred;
* :func:`read_csv_null_tokens`: a headed CSV in which several tokens mean missing;
* :func:`read_part_files`: every file of a folder whose name matches a part
  pattern, stacked by column name, with ``part`` (the file name's digits) added;
* :func:`write_csv` and :func:`write_named_tables`: publishing sinks.

Spark reads many CSV files by position; part files are therefore read one
header layout at a time (``enforceSchema`` off, so a reordered header is an
error rather than silently swapped columns) and stacked by name.

Large files are split among tasks. Where quoted fields hold line breaks, pass
``multi_line=True``: a file is then read by one task, as its lines no longer tell
where a record begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testtrail import config
from testtrail.functions import recode


def quoted(multi_line: bool = False) -> dict[str, str]:
    """Reader options for headed files whose quoted fields may hold commas and doubled quotes."""
    return {"header": "true", "multiLine": str(multi_line).lower(), "quote": '"', "escape": '"'}


def read_typed_csv(spark: SparkSession, path: str, time_columns: tuple[str, ...] = (), multi_line: bool = False) -> DataFrame:
    """All columns as trimmed text (``NA`` and empty are null); ``time_columns`` parsed as UTC times."""
    raw = spark.read.options(**quoted(multi_line)).option("inferSchema", False).csv(path)
    cleaned = raw.select(*[recode.clean_text(c).alias(c) for c in raw.columns])
    return cleaned.withColumns({c: recode.parse_collection_time(c, cleaned=True) for c in time_columns})


def read_inferred_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headed CSV with inferred types; ``NA`` is null."""
    return spark.read.options(**quoted(multi_line)).option("inferSchema", True).option("nullValue", "NA").csv(path)


def read_csv_null_tokens(
    spark: SparkSession, path: str, tokens: tuple[str, ...] = config.MISSING_TOKENS,
    types: dict[str, str] | None = None, multi_line: bool = False,
) -> DataFrame:
    """A headed CSV where any of ``tokens`` means missing; ``types`` casts columns leniently."""
    raw = spark.read.options(**quoted(multi_line)).option("inferSchema", False).csv(path)
    out = raw.select(*[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) for c in raw.columns])
    if types:
        out = out.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
    return out


def _header(spark: SparkSession, fs, path) -> tuple[str, ...]:
    """The column names in a file's first line, read without a job."""
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return tuple((reader.readLine() or "").split(","))
    finally:
        reader.close()


def read_part_files(
    spark: SparkSession, folder: str, glob: str = "*_[0-9].csv", time_columns: tuple[str, ...] = (), multi_line: bool = False,
) -> DataFrame:
    """Stack the part files of ``folder`` by column name and add ``part``.

    Files are grouped by header line; each group is one scan and the groups are
    unioned by name, with columns missing from a group left null.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, glob)))
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in sorted((s.getPath() for s in statuses), key=str):
        groups.setdefault(_header(spark, fs, path), []).append(str(path))
    frames = []
    for paths in groups.values():
        raw = (
            spark.read.options(**quoted(multi_line)).option("inferSchema", False)
            .option("enforceSchema", False).csv(paths)
            .withColumn("file_name", F.col("_metadata.file_name"))
        )
        cleaned = raw.select(
            *[recode.clean_text(c).alias(c) for c in raw.columns if c != "file_name"], "file_name",
        )
        frames.append(cleaned.withColumn("part", recode.digits_only("file_name")))
    if not frames:
        raise FileNotFoundError(f"no part files matching {glob} in {folder}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.withColumns({c: recode.parse_collection_time(c, cleaned=True) for c in time_columns})


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV parts, null written ``NA``, no row names; text is written as it is (no trimming)."""
    (
        df.write.mode(mode).option("header", True).option("nullValue", "NA").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_named_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Publish each table under its name: ``<folder>/<name>/``, as Parquet or CSV."""
    for name, df in tables.items():
        target = os.path.join(folder, name)
        if fmt == "csv":
            write_csv(df, target, mode)
        else:
            df.write.mode(mode).parquet(target)
