"""Result-sequence signatures, frequency tables and history-pattern taxonomy.

* :func:`entity_sequences` gives every entity (e.g. an encounter) its collapsed
  result and assay sequences over all its records, nulls written ``NA`` and each
  null a run of its own (``1, null, null, 1`` gives ``1NANA1``).
* :func:`sequence_frequency` counts entities per sequence with their share.
* :func:`run_patterns` describes each anchored history by its run structure
  (``M1`` first;last result, ``M2`` run shape, ``M3`` full run notation, ``M4``
  abbreviated notation) and :func:`detail_counts` / :func:`hierarchy_counts`
  count people per pattern.

Sequences are built per time slice first; an entity's sequence joins the texts of
its slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from testtrail import config
from testtrail.functions import formatting
from testtrail.operators import entity as E

NA = "NA"
# Run length written in the pattern notation: one test, or two and more.
SINGLE_RUN, MULTI_RUN = "1", "≥2"
NOT_DEFINED = "Not Defined"
#: Runs whose tokens are joined at once; an entity's notation joins the texts of these pieces.
RUNS_PER_PIECE = 1_000


def _token(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NA))


def entity_sequences(
    typed: DataFrame,
    key: str,
    codes: dict[str, str],
    time: str = "DATE_COLLECTED",
    tie: str = "src_order",
    slice_seconds: int = config.SLICE_SECONDS,
) -> DataFrame:
    """Collapsed code sequences per entity over all its records.

    ``codes`` maps an output name (e.g. ``PCR_seq``) to an integer code column.
    Rows are ordered by ``time`` (nulls last), then ``tie``; repeats of a source
    line (equal ``tie``) count once. Returns ``key``, one string per code and
    ``n_tests``.
    """
    w = E.in_slice(time, tie)
    rows = E.distinct_lines(E.sliced(typed, key, time, tie, slice_seconds), time, tie)
    rows = rows.withColumns({"_n": F.row_number().over(w)} | {f"_before_{n}": F.lag(c).over(w) for n, c in codes.items()})

    def starts_run(value: Column, before: Column) -> Column:
        return value.isNull() | before.isNull() | (value != before)

    # A slice's text leaves out its first code: whether that starts a run depends on the slice before.
    parts = [F.count(F.lit(1)).alias("_rows")]
    for name, c in codes.items():
        later = (F.col("_n") > 1) & starts_run(F.col(c), F.col(f"_before_{name}"))
        tokens = F.array_sort(F.collect_list(F.when(later, F.struct(F.col("_n"), _token(F.col(c)).alias("t")))))
        parts += [
            F.min_by(c, "_n").alias(f"_first_{name}"), F.max_by(c, "_n").alias(f"_last_{name}"),
            F.array_join(F.transform(tokens, lambda x: x["t"]), "").alias(f"_rest_{name}"),
        ]
    slices = rows.groupBy(*E.PARTS).agg(*parts)
    slices = slices.withColumns({f"_last_{n}": F.lag(f"_last_{n}").over(E.slices_in_order()) for n in codes})
    texts = [F.sum("_rows").alias("n_tests")]
    for name in codes:
        first = F.col(f"_first_{name}")
        head = F.when(starts_run(first, F.col(f"_last_{name}")), _token(first)).otherwise("")
        piece = F.struct(F.col(E.SLICE), F.concat(head, f"_rest_{name}").alias("t"))
        texts.append(F.array_join(F.transform(F.array_sort(F.collect_list(piece)), lambda x: x["t"]), "").alias(name))
    return slices.groupBy(*E.ENTITY).agg(*texts).select(E.key_column(key), "n_tests", *codes)


def sequence_frequency(seqs: DataFrame, by: list[str], seq: str = "PCR_seq", min_tests: int = 3) -> DataFrame:
    """Entities per sequence (within ``by`` groups), with ``pct`` of the group's entities.

    Only entities with at least ``min_tests`` records count. The overall total is
    one aggregated row attached by a broadcast; group totals come from a window
    over the (small) grouped table.
    """
    counted = (
        seqs.filter(F.col("n_tests") >= min_tests)
        .groupBy(*by, seq)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if by:
        with_total = counted.withColumn("_total", F.sum("n").over(Window.partitionBy(*by)))
    else:
        # One row; its sum reads the shuffled counts again, not the input.
        with_total = counted.crossJoin(F.broadcast(counted.agg(F.sum("n").alias("_total"))))
    return with_total.select(
        *by, seq, F.col("n").cast("long"), formatting.format_percent("n", "_total").alias("pct"),
    )


def run_tokens(runs: DataFrame) -> DataFrame:
    """Token ``{value:1}`` or ``{value:≥2}`` for each run."""
    size = F.when(F.col("length") == 1, F.lit(SINGLE_RUN)).otherwise(F.lit(MULTI_RUN))
    return runs.withColumn("_tok", F.concat(F.lit("{"), F.col("value").cast("string"), F.lit(":"), size, F.lit("}")))


def run_patterns(runs: DataFrame, keys: list[str]) -> DataFrame:
    """``M1``..``M4`` per entity from its runs (``run_no``, ``value``, ``length``).

    M1 is ``1;`` and the last run's value; M2 is ``1,1`` for one run, ``1,0`` for
    two, else ``1,x,`` and the last value; both are ``Not Defined`` when the
    history starts with 0. M3 joins the run tokens with spaces; M4 is M3 when M2
    has no ``x``, else the first token, `` x `` and the last token.
    """
    def joined(order: str, text: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), " ").alias("M3")

    pieces = run_tokens(runs).groupBy(*keys, F.floor(F.col("run_no") / RUNS_PER_PIECE).alias("_piece")).agg(
        F.count(F.lit(1)).alias("_nr"),
        F.min_by("value", "run_no").alias("_first_v"),
        F.max_by("value", "run_no").alias("_last_v"),
        F.min_by("_tok", "run_no").alias("_first_t"),
        F.max_by("_tok", "run_no").alias("_last_t"),
        joined("run_no", "_tok"),
    )
    per = pieces.groupBy(*keys).agg(
        F.sum("_nr").alias("_nr"),
        *[F.min_by(c, "_piece").alias(c) for c in ("_first_v", "_first_t")],
        *[F.max_by(c, "_piece").alias(c) for c in ("_last_v", "_last_t")],
        joined("_piece", "M3"),
    )
    last = F.col("_last_v").cast("string")
    defined = F.col("_first_v") == 1
    m1 = F.when(defined, F.concat(F.lit("1;"), last)).otherwise(F.lit(NOT_DEFINED))
    m2 = (
        F.when(~defined, F.lit(NOT_DEFINED))
        .when(F.col("_nr") == 1, F.lit("1,1"))
        .when(F.col("_nr") == 2, F.lit("1,0"))
        .otherwise(F.concat(F.lit("1,x,"), last))
    )
    out = per.withColumns({"M1": m1, "M2": m2})
    m4 = F.when(F.col("M2").contains("x"), F.concat_ws(" x ", "_first_t", "_last_t")).otherwise(F.col("M3"))
    return out.withColumn("M4", m4).select(*keys, "M1", "M2", "M3", "M4")


def detail_counts(patterns: DataFrame) -> DataFrame:
    """People per (M1, M2, M3), listed with M4."""
    return patterns.groupBy("M1", "M2", "M3").agg(
        F.first("M4").alias("M4"), F.count(F.lit(1)).alias("n_M3"),
    ).select("M1", "M2", "M4", "M3", F.col("n_M3").cast("long"))


def hierarchy_counts(patterns: DataFrame) -> DataFrame:
    """People per (M1, M2, M4) with M2 and M1 subtotals as columns (no subtotal rows)."""
    c = patterns.groupBy("M1", "M2", "M4").agg(F.count(F.lit(1)).alias("n_M4"))
    return c.select(
        "M1", "M2", "M4",
        F.sum("n_M4").over(Window.partitionBy("M1")).cast("long").alias("n_M1"),
        F.sum("n_M4").over(Window.partitionBy("M2")).cast("long").alias("n_M2"),
        F.col("n_M4").cast("long"),
    )


def format_hierarchy(counts: DataFrame, total: Column) -> DataFrame:
    """Counts written ``N (P%)`` against ``total``."""
    return counts.select(
        "M1", "M2", "M4",
        *[formatting.format_count_percent(c, total).alias(c) for c in ("n_M1", "n_M2", "n_M4")],
    )
