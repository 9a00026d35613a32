"""Quality rules from a table of thresholds, compiled into one projection of built-in functions.

Words are runs of characters other than space and U+0009 to U+000D; lines end at \\n. A null
text has no words and fails. Each row is judged by itself, so repeated rows, null ids and
further columns change nothing; columns of ``docs`` with the name of a result are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for as with was on be by are this from or an at "
    "le la les de des du et en un une que qui pour dans est par sur au pas avec "
    "der die das und ist von mit den im dem ein eine nicht sich auf für zu als auch "
    "el los las del y se por con una su para es al no"
).split()

#: Measure, least and greatest value (None: no limit). A document passes if it meets every row.
THRESHOLDS = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("exclamations_per_word", None, 0.4),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _replaced(text: Column, characters: str, by: str = "") -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more."""

    def covered(windows: Column) -> Column:
        entries = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda e: F.filter(e, lambda x, i: (x["h"] == F.get(e, i - 1)["h"]) | (x["h"] == F.get(e, i + 1)["h"]))
        places = let(entries, lambda e: F.array_sort(F.transform(again(e), lambda x: x["i"])))
        gaps = let(places, lambda p: F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)

    def joined(h: Column, apart: int) -> Column:
        """Hashes of each item with the one ``apart`` places on; windows double with each step."""
        left = F.greatest(F.size(h) - apart, F.lit(0))
        return F.zip_with(F.slice(h, 1, left), F.slice(h, apart + 1, left), lambda x, y: F.xxhash64(x, y))

    windows = let(let(hashes, lambda h: joined(h, 1)), lambda h: joined(h, 2))
    windows = let(windows, lambda h: joined(h, 4))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))


def measures(text: Column) -> Column:
    """All counts and ratios of a text as one struct."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    spaced = _replaced(text, WHITE_SPACE[1:], " ")
    word_list = F.filter(F.split(spaced, " "), lambda w: w != "")
    line_list = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    stop = lambda words: F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))
    counted = let(word_list, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _repeated_words(F.transform(w, lambda x: F.xxhash64(x))).alias("n_repeat_words"),
        stop(w).cast("long").alias("n_stop_words"),
    ))
    lines = let(line_list, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    word_chars = F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long")
    count_of = lambda signs: (F.length(text) - F.length(_replaced(text, signs))).cast("long")
    per = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return let(F.struct(counted.alias("w"), lines.alias("l"), word_chars.alias("c"), count_of(SYMBOLS).alias("s"), count_of("!").alias("e")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"), m["c"].alias("word_chars"), m["s"].alias("n_symbols"),
        m["l"]["n_dup_lines"].alias("n_dup_lines"), m["w"]["n_repeat_words"].alias("n_repeat_words"),
        per(m["c"], m["w"]["n_words"]).alias("mean_word_length"),
        per(m["s"], m["w"]["n_words"]).alias("symbols_per_word"),
        per(m["e"], m["w"]["n_words"]).alias("exclamations_per_word"),
        per(m["w"]["n_stop_words"], m["w"]["n_words"]).alias("stop_word_share"),
        per(m["l"]["n_dup_lines"], m["l"]["n_lines"]).alias("duplicate_line_share"),
    ))


def compiled(thresholds: tuple, of: Column) -> Column:
    """The table as one condition on the struct of measures."""
    met = F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            met = met & (of[name] >= least)
        if most is not None:
            met = met & (of[name] <= most)
    return met


def failed(m: Column) -> Column:
    """Too short, or mostly repeated: such texts fail whatever the table says."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def accepted(m: Column, thresholds: tuple = THRESHOLDS) -> Column:
    """The verdict on a struct of measures."""
    return ~failed(m) & compiled(thresholds, m)


def with_quality_rules(docs: DataFrame, text_col: str = "text", thresholds: tuple = THRESHOLDS) -> DataFrame:
    """``docs`` with its measures, base_failed (too short, or mostly repeated) and kept."""
    judged = let(measures(F.col(text_col)), lambda m: F.struct(
        m.alias("m"), failed(m).alias("base_failed"), accepted(m, thresholds).alias("kept"),
    ))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *(t[0] for t in thresholds)]
    out = docs.withColumn("_judged", judged)
    return out.withColumns({
        **{n: F.col("_judged")["m"][n] for n in names},
        "base_failed": F.col("_judged")["base_failed"], "kept": F.col("_judged")["kept"],
    }).drop("_judged")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, ratios and the verdict of the rules for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_quality_rules(docs).drop("text")
