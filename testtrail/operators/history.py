"""Re-positivity operators on per-entity test histories.

An entity (a person or an encounter) has a history: its valid tests ordered by
collection time, then ``src_order``, the first one kept where several share a time.
Results are 0 or 1. The *anchored* history starts at the first positive. It
alternates between runs of positives and runs of negatives, so

* a run starts wherever a result differs from the one before, with 0 assumed before
  the first test;
* the collapsed signature (``flag_seq``) is ``1010...`` cut to the number of runs;
* the liberal label is ``Abnormal`` from three runs on, the conservative one if some
  positive follows at least ``k`` negatives that follow a positive;
* a negative spell lasts from the first negative of a run to the positive that ends it.

Runs are counted inside time slices first; one row per slice carries what crosses
from one slice to the next (see :mod:`testtrail.operators.entity`).
:func:`first_positives` needs only those rows. :func:`histories` joins them back to
the tests, on the keys by which the tests are already partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from testtrail import config
from testtrail.operators import entity as E

TIME = "DATE_COLLECTED"
ORDER_TIE = "src_order"
RESULT = "RESULT_num"
DAY_MICROS = 86_400_000_000.0

LABELS = ["n_anchored", "n_runs", "flag_seq", "patterns", "patterns2", "diff_max", "diff_min"]
#: Labels that slices carry; the signature follows from the number of runs.
_CARRIED_LABELS = [c for c in LABELS if c != "flag_seq"]


def signature_from_runs(n_runs: Column) -> Column:
    """``1``, ``10``, ``101``, ... : the collapsed signature of an anchored history.

    It may hold as many characters as an entity has runs, so it is copied from a long
    pattern in one pass, and only made for rows that leave the job.
    """
    n = n_runs.cast("int")
    return F.when(n > 0, F.rpad(F.lit("1"), n, F.lit("01" * 512)))


def liberal_label(n_runs: Column) -> Column:
    """``Normal`` when the signature is ``1`` or ``10`` (at most two runs), else ``Abnormal``."""
    return F.when(n_runs.isNull(), F.lit(None).cast("string")).when(n_runs <= 2, "Normal").otherwise("Abnormal")


def days_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(DAY_MICROS)


def first_per_time(valid: DataFrame, key: str = "PERSON_ID", slice_seconds: int = config.SLICE_SECONDS) -> DataFrame:
    """The first test, by ``src_order``, per entity and collection time, with its entity and slice columns.

    Equal times share a slice. Whole-row repeats of a source line go with the rest;
    tests without a time are all kept.
    """
    rows = E.sliced(valid, key, TIME, ORDER_TIE, slice_seconds)
    same = F.lag(TIME).over(E.in_slice(TIME, ORDER_TIE)) == F.col(TIME)
    return rows.withColumn("_same", F.coalesce(same, F.lit(False))).filter(~F.col("_same")).drop("_same")


def _counted_in_slices(deduped: DataFrame) -> DataFrame:
    """Tests with what their own slice says about them.

    Adds the position ``_n``, the previous result ``_prev``, whether the result differs
    from it (``_change``), positives and changes so far (``_n_pos``, ``_n_change``) and
    position and time of the last change before this test (``_change_n``, ``_change_t``).
    """
    w = E.in_slice(TIME, ORDER_TIE)
    rows = deduped.withColumns({"_n": F.row_number().over(w), "_prev": F.lag(RESULT).over(w)})
    rows = rows.withColumn("_change", F.coalesce(F.col("_prev") != F.col(RESULT), F.lit(False)))
    return rows.withColumns({
        "_n_pos": F.count_if(F.col(RESULT) == 1).over(E.up_to_here(w)),
        "_n_change": F.count_if("_change").over(E.up_to_here(w)),
        "_change_n": F.max(F.when(F.col("_change"), F.col("_n"))).over(E.before(w)),
        "_change_t": F.max(F.when(F.col("_change"), F.col(TIME))).over(E.before(w)),
    })


def _slice_summary(rows: DataFrame, k: int, kept: list[str]) -> DataFrame:
    """One row per slice: what came before it, and the labels of its entity.

    ``kept`` columns of the slice's first positive test are in the struct ``_first``.

    Most slices hold one test, so there are nearly as many slices as tests. The first test
    is taken as a struct, for which Spark sums up the sorted rows one slice after another
    and holds no table of all slices in memory. What only slices with a positive test or a
    change of result have is in structs that are null elsewhere, so that most of the
    rows that are sorted by entity are short.
    """
    change, closes = F.col("_change"), F.col("_change") & (F.col(RESULT) == 1)
    gap = F.when(closes, days_between(F.col("_change_t"), F.col(TIME)))
    first = [F.min_by(c, F.when(F.col(RESULT) == 1, F.col("_n"))).alias(f"_first_{c}") for c in kept]
    inner = ["_c1_n", "_c1_t", "_cz_n", "_cz_t", "_hits", "_gap_max", "_gap_min"]
    slices = rows.groupBy(*E.PARTS).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(RESULT) == 1).alias("_positives"),
        F.count_if(change).alias("_changes"),
        F.min(F.struct("_n", RESULT, TIME)).alias("_test1"), F.max_by(RESULT, "_n").alias("_r_end"),
        F.min(F.when(change, F.col("_n"))).alias("_c1_n"), F.min(F.when(change, F.col(TIME))).alias("_c1_t"),
        F.max(F.when(change, F.col("_n"))).alias("_cz_n"), F.max(F.when(change, F.col(TIME))).alias("_cz_t"),
        F.count_if(closes & (F.col("_n") - F.col("_change_n") >= k)).alias("_hits"),
        F.max(gap).alias("_gap_max"), F.min(gap).alias("_gap_min"),
        *first,
    ).select(
        *E.PARTS, "_rows", "_positives", "_changes", "_r_end", F.col("_test1")[RESULT].alias("_r1"), F.col("_test1")[TIME].alias("_t1"),
        F.when(F.col("_changes") > 0, F.struct(*inner)).alias("_inner"),
        *([F.when(F.col("_positives") > 0, F.struct(*[f"_first_{c}" for c in kept])).alias("_first")] if kept else []),
    )
    in_order, whole = E.slices_in_order(), E.all_slices()
    earlier = E.before(in_order)
    slices = slices.withColumns({
        "_rows_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)),
        "_pos_before": F.coalesce(F.sum("_positives").over(earlier), F.lit(0)),
        "_r_before": F.lag("_r_end").over(in_order),
    })
    # Whether the slice's first test starts a run, and the slice's first and last run starts.
    starts = F.col("_r1") != F.coalesce(F.col("_r_before"), F.lit(0))
    slices = slices.withColumn("_starts", starts).withColumns({
        "_start1_n": F.col("_rows_before") + F.when(starts, 1).otherwise(F.col("_inner._c1_n")),
        "_startz_n": F.col("_rows_before") + F.coalesce(F.col("_inner._cz_n"), F.when(starts, 1)),
        "_startz_t": F.coalesce(F.col("_inner._cz_t"), F.when(starts, F.col("_t1"))),
        "_n_starts": F.col("_changes") + starts.cast("long"),
    })
    slices = slices.withColumns({
        "_runs_before": F.coalesce(F.sum("_n_starts").over(earlier), F.lit(0)),
        "_start_n_before": F.max("_startz_n").over(earlier),
        "_start_t_before": F.max("_startz_t").over(earlier),
    })
    # The slice's first run of positives may end a spell that began with its first test or before it.
    at_once, own_start = F.col("_r1") == 1, F.col("_starts")
    ended = ~at_once | own_start
    end_n = F.col("_rows_before") + F.when(at_once, 1).otherwise(F.col("_inner._c1_n"))
    end_t = F.when(at_once, F.col("_t1")).otherwise(F.col("_inner._c1_t"))
    begun_here = ~at_once & own_start
    begin_n = F.when(begun_here, F.col("_rows_before") + 1).otherwise(F.col("_start_n_before"))
    begin_t = F.when(begun_here, F.col("_t1")).otherwise(F.col("_start_t_before"))
    slices = slices.withColumns({
        "_hits": F.coalesce("_inner._hits", F.lit(0)) + F.coalesce((ended & (end_n - begin_n >= k)).cast("long"), F.lit(0)),
        "_gap": F.when(ended, days_between(begin_t, end_t)),
    })
    slices = slices.withColumns({
        "_anchor_n": F.min("_start1_n").over(whole),
        "_total": F.sum("_rows").over(whole),
        "n_runs": F.sum("_n_starts").over(whole),
        "_hits": F.sum("_hits").over(whole),
        "diff_max": F.max(F.greatest("_gap", "_inner._gap_max")).over(whole),
        "diff_min": F.min(F.least("_gap", "_inner._gap_min")).over(whole),
    })
    positive = F.col("n_runs") > 0
    return slices.withColumns({
        "n_anchored": F.coalesce(F.col("_total") - F.col("_anchor_n") + 1, F.lit(0)),
        "patterns": F.when(positive, liberal_label(F.col("n_runs"))),
        "patterns2": F.when(positive, F.when(F.col("_hits") > 0, "Abnormal").otherwise("Normal")),
    })


def histories(
    valid: DataFrame, key: str = "PERSON_ID", k: int = config.CONSERVATIVE_RUN,
    slice_seconds: int = config.SLICE_SECONDS,
) -> DataFrame:
    """Valid tests to labelled, de-duplicated history rows (anchored or not).

    Rows keep their columns and gain ``flag`` (positives so far, this one included),
    ``_pos`` (position in the entity), ``_prev`` (previous result), ``_anch`` (in the
    anchored history), ``_start`` (starts a run of it), ``run_no``, ``_spell_start`` (time
    of the previous run start) and the entity's :data:`LABELS`: number of anchored tests
    and runs, signature, liberal and conservative label, longest and shortest negative
    spell in days. Entities that were never positive have null labels.
    """
    rows = _counted_in_slices(first_per_time(valid, key, slice_seconds))
    carried = _slice_summary(rows, k, []).select(
        *E.PARTS, "_rows_before", "_pos_before", "_r_before", "_starts", "_t1", "_runs_before", "_start_t_before", *_CARRIED_LABELS,
    )
    first = F.col("_n") == 1
    joined = rows.join(carried, E.PARTS).withColumns({
        "flag": F.col("_pos_before") + F.col("_n_pos"),
        "_pos": F.col("_rows_before") + F.col("_n"),
        "_prev": F.when(first, F.col("_r_before")).otherwise(F.col("_prev")),
        "_start": F.when(first, F.col("_starts")).otherwise(F.col("_change")),
        "run_no": F.col("_runs_before") + F.col("_starts").cast("long") + F.col("_n_change"),
        "_spell_start": F.coalesce(
            F.col("_change_t"), F.when(~first & F.col("_starts"), F.col("_t1")), F.col("_start_t_before"),
        ),
        "flag_seq": signature_from_runs(F.col("n_runs")),
    })
    return joined.withColumn("_anch", F.col("run_no") > 0).select(
        *E.ENTITY, *valid.columns, "flag", "_pos", "_prev", "_anch", "_start", "run_no", "_spell_start", *LABELS,
    )


def first_positives(
    valid: DataFrame, key: str = "PERSON_ID", k: int = config.CONSERVATIVE_RUN,
    slice_seconds: int = config.SLICE_SECONDS,
) -> DataFrame:
    """Each entity's first positive test with the entity's :data:`LABELS`; ``flag`` is 1.

    The same rows as the first anchored ones of :func:`histories`, without a join. Each
    slice with a positive test carries all columns of ``valid``, so select those of use before.
    """
    rows = _counted_in_slices(first_per_time(valid, key, slice_seconds))
    known = {key: E.key_column(key), RESULT: F.lit(1).cast(valid.schema[RESULT].dataType).alias(RESULT)}
    slices = _slice_summary(rows, k, [c for c in valid.columns if c not in known])
    first = slices.filter(F.col("_start1_n") == F.col("_anchor_n")).withColumn("flag_seq", signature_from_runs(F.col("n_runs")))
    return first.select(
        *E.ENTITY, *[known[c] if c in known else F.col(f"_first._first_{c}").alias(c) for c in valid.columns],
        F.lit(1).cast("long").alias("flag"), *LABELS,
    )


def anchored(hist: DataFrame) -> DataFrame:
    return hist.filter("_anch")


def transitions(hist: DataFrame) -> Column:
    """Step of the anchored history: result minus previous result; 0 on the first anchored row."""
    first_anchored = (F.col("flag") == 1) & (F.col(RESULT) == 1)
    return F.when(first_anchored, F.lit(0)).otherwise(F.col(RESULT) - F.col("_prev")).cast("int")


def runs(hist: DataFrame) -> DataFrame:
    """One row per maximal run of the anchored history (entity key pair kept)."""
    return (
        anchored(hist)
        .groupBy(*E.ENTITY, "run_no")
        .agg(
            F.max(RESULT).alias("value"),
            F.count(F.lit(1)).alias("length"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
        )
    )


def spells(hist: DataFrame) -> DataFrame:
    """Closed negative spells of the anchored history, one row per spell.

    A spell closes at a run start with result 1 after the first run; it starts
    at the previous run start, the spell's first negative.
    """
    closing = anchored(hist).filter(F.col("_start") & (F.col(RESULT) == 1) & (F.col("run_no") >= 2))
    return closing.select(
        "*",
        ((F.col("run_no") - 1) / 2).cast("int").alias("spell_no"),
        F.col("_spell_start").alias("spell_start"),
        F.col(TIME).alias("spell_end"),
        days_between(F.col("_spell_start"), F.col(TIME)).alias("gap_days"),
    )
