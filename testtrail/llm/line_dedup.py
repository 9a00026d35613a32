"""Removal of passages that repeat earlier text, found by winnowing over word hashes.

A passage is a run of at least ``MIN_WORDS`` words, wherever in a line it begins or ends. From
every word on, the next ``MIN_WORDS`` words are a window; the smallest hash among its runs of
``GRAM`` words is its fingerprint. Equal windows have equal fingerprints wherever they stand,
so only text around shared fingerprints is compared. Neighbouring windows with one fingerprint
form a stretch: stretches are compared whole first, and where different ones share a
fingerprint, as at the ends of a repeat, window by window. Equal windows overlap, so together
they extend each match in both directions to its first and last word. All but the first
occurrence, by document id and word, are deleted.

White space does not count in comparisons; what is left keeps its own. Where the deleted words
held a line break, the words around them stay on different lines. A null text stays null. Rows
with equal id and text are one document and get the same result. A null id comes before all
others. Only built-in functions run on the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from testtrail.llm.quality_rules import let
from testtrail.session import materialize

MIN_WORDS = 50
GRAM = 16
_SPACE = " \t\n\x0b\f\r"


def _word_hashes(text: Column) -> Column:
    return F.transform(F.split(F.btrim(text, F.lit(_SPACE)), f"[{_SPACE}]+"), lambda w: F.xxhash64(w))


def _over_runs(values: Column, n: int, combine: Callable[..., Column]) -> Column:
    """For each place, ``combine`` over the ``n`` values from there on; each pass covers up to four times as many."""
    covered = 1
    while covered < n:
        reach = min(4 * covered, n)
        steps = [*range(covered, reach - covered, covered), reach - covered]
        values = let(values, lambda v: F.transform(v, lambda x, i: combine(x, *(F.get(v, i + step) for step in steps))))
        covered = reach
    return values


def _stretches(words: Column, min_words: int) -> Column:
    """Runs of windows with one fingerprint: first and last word, fingerprint, hash of all words."""
    gram = min(GRAM, min_words)
    reach = min_words - gram + 1
    n_windows = F.size(words) - (min_words - 1)
    place = lambda least: least.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")

    def cut(grams: Column) -> Column:
        # the place in the low half tells equal hashes apart, so a stretch never holds a window twice
        placed = F.transform(grams, lambda g, i: F.shiftleft(g, 32) + i)
        # the smallest changes when a smaller one comes in on the right or the old one falls out on the left
        first = lambda x, before: F.when(before.isNull(), 0).when(x < before, place(x) - (reach - 1)).otherwise(place(before) + 1)
        return let(F.array_distinct(_over_runs(placed, reach, F.least)), lambda least: let(
            F.filter(F.transform(least, lambda x, k: F.struct(first(x, F.get(least, k - 1)).alias("first"), place(x).alias("at"))), lambda x: x["first"] < n_windows),
            lambda starts: F.transform(starts, lambda x, k: let(
                F.coalesce(F.get(starts, k + 1)["first"], n_windows) + (min_words - 2),
                lambda last: F.struct(
                    x["first"].alias("first"), last.alias("last"), F.get(grams, x["at"]).alias("fingerprint"),
                    F.xxhash64(F.slice(words, x["first"] + 1, last - x["first"] + 1)).alias("content"),
                ),
            )),
        ))

    return let(_over_runs(words, gram, F.xxhash64), cut)


def stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every stretch of (id, text_hash): first and last word, fingerprint, hash of all words."""
    found = let(_word_hashes(F.col("text")), lambda w: F.when(F.size(w) >= min_words, _stretches(w, min_words)))
    # the text is hashed before there is a row for each stretch
    each = docs.select("id", F.xxhash64("text").alias("text_hash"), found.alias("found"))
    return each.select("id", "text_hash", F.explode_outer("found").alias("s")).where("s is not null").select("id", "text_hash", "s.*")


def _windows(docs: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """The windows of the given stretches: first and last word, hash of all words."""
    parts = found.groupBy("id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("parts"))
    parts = parts.toDF("_id", "_text_hash", "parts").hint("shuffle_hash")
    content = lambda w, i: F.struct(i.alias("first"), (i + (min_words - 1)).alias("last"), F.xxhash64(F.slice(w, i + 1, min_words)).alias("content"))
    each = let(_word_hashes(F.col("text")), lambda w: F.flatten(F.transform(
        "parts", lambda p: F.transform(F.sequence(p["first"], p["last"] - (min_words - 1)), lambda i: content(w, i)),
    )))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    return docs.join(parts, same).select("id", F.col("_text_hash").alias("text_hash"), F.explode(each).alias("w")).select("id", "text_hash", "w.*")


def _earliest(found: DataFrame, *more: Column) -> DataFrame:
    """For each content its first row ``e`` and the number of rows ``n``; written, so that joins can split frequent contents."""
    return materialize(found.groupBy("content").agg(F.min(F.struct("id", "text_hash", "first", "last")).alias("e"), F.count("*").alias("n"), *more))


def _later(found: DataFrame, earliest: DataFrame, min_words: int) -> DataFrame:
    """What repeats an earlier row of equal content, without words of that row's first window."""
    same_text = F.col("id").eqNullSafe(F.col("e.id")) & (F.col("text_hash") == F.col("e.text_hash"))
    start = F.when(same_text, F.greatest("first", F.col("e.first") + min_words)).otherwise(F.col("first"))
    return (
        found.join(earliest.where("n > 1").hint("shuffle_hash"), "content").where(~same_text | (F.col("first") > F.col("e.first")))
        .select("id", "text_hash", start.alias("first"), "last").where("first <= last")
    )


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each (id, text_hash) with repeats: ``runs``, its disjoint runs of words that occurred before, in order."""
    found = materialize(stretches(docs, min_words))
    place = F.xxhash64("id", "text_hash", "first")
    # written before the join, so that a fingerprint with a large share of all rows can be split among tasks
    shared = materialize(
        found.groupBy("fingerprint")
        .agg(F.min(place).alias("a"), F.max(place).alias("b"), (F.min("content") != F.max("content")).alias("differs"))
        .where("a <> b").select("fingerprint", "differs")
    )
    near = materialize(found.join(shared.hint("shuffle_hash"), "fingerprint").drop("fingerprint"))
    whole = _earliest(near, F.bool_or("differs").alias("differs"))
    # a window's first occurrence lies in the first occurrence of its stretch
    windows = materialize(_windows(docs, whole.where("differs").select("e.*"), min_words))
    later = _later(near, whole, min_words).union(_later(windows, _earliest(windows), min_words))
    document = Window.partitionBy("id", "text_hash").orderBy("first", "last")
    reached = F.max("last").over(document.rowsBetween(Window.unboundedPreceding, -1))
    return (
        later.withColumn("opens", F.coalesce((F.col("first") > reached + 1).cast("long"), F.lit(1)))
        .withColumn("run", F.sum("opens").over(document.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


def _without(text: Column, runs: Column) -> Column:
    """The text without the given runs of words, and how many lines lost words."""
    breaks = lambda part: F.length(part) - F.length(F.replace(part, F.lit("\n"), F.lit("")))
    # each word with the white space after it
    tokens = F.split(F.regexp_replace(text, f"^[{_SPACE}]+", ""), f"(?<=[{_SPACE}])(?=[^{_SPACE}])")

    def cut(words: Column) -> Column:
        joined = lambda first, past: F.array_join(F.slice(words, first + 1, past - first), "")

        def piece(run: Column, i: Column) -> Column:
            """What is kept before a run, with a line break if only the run had one."""
            past = F.coalesce(F.get(runs, i - 1)["last"] + 1, F.lit(0))
            return let(F.struct(joined(past, run["first"]).alias("kept"), joined(run["first"], run["last"]).alias("most"), F.get(words, run["last"]).alias("end")), lambda p: F.struct(
                F.concat(p["kept"], F.when(
                    (run["first"] > 0) & (breaks(F.get(words, run["first"] - 1)) == 0) & (breaks(F.concat(p["most"], p["end"])) > 0), "\n",
                ).otherwise("")).alias("text"),
                # a line that lost words to the run before is counted there
                (breaks(p["most"]) + F.when((i > 0) & (breaks(F.concat(F.get(words, past - 1), p["kept"])) == 0), 0).otherwise(1)).alias("lines"),
            ))

        return let(F.transform(runs, piece), lambda pieces: let(F.element_at(runs, -1)["last"] + 1, lambda past: F.struct(
            F.concat(
                F.when(runs[0]["first"] > 0, F.regexp_extract(text, f"^[{_SPACE}]*", 0)).otherwise(""),
                F.when(past < F.size(words), F.concat(F.array_join(pieces["text"], ""), joined(past, F.size(words))))
                .otherwise(F.rtrim(F.array_join(pieces["text"], ""), F.lit(_SPACE))),
            ).alias("text"),
            F.aggregate(pieces["lines"], F.lit(0).cast("long"), lambda n, x: n + x).alias("lines"),
        )))

    return let(tokens, cut)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, and removed_lines: how many lines lost words."""
    runs = repeated_runs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), min_words)
    runs = runs.toDF("_id", "_text_hash", "_runs").hint("shuffle_hash")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_text_hash"))
    left = F.when(F.col("_runs").isNotNull(), _without(F.col(text_col), F.col("_runs")))
    return docs.join(runs, same, "left").withColumn("_left", left).withColumns({
        text_col: F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(F.col("_left.text")), "removed_lines": F.coalesce("_left.lines", F.lit(0).cast("long")),
    }).drop("_id", "_text_hash", "_runs", "_left")


def line_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the text that is left once later repeats of long passages are cut."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs)
