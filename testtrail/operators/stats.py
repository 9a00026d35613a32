"""Group comparisons and prevalence intervals as Spark aggregates.

Row-level work is a grouped aggregate (counts, sums, sums of squares), so it
is partial-aggregated on the executors and only a few rows per variable reach
the final step. Tail probabilities of the t and chi-square distributions come
from Apache Commons Math, which ships with Spark, through ``reflect``.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUPS = ("Abnormal", "Normal")
Z95 = 1.959963984540054  # two-sided 95% standard normal quantile


def chi2_upper_tail(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for X ~ chi-square(dof): regularized upper incomplete gamma Q(dof/2, stat/2)."""
    return F.try_reflect(
        F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
        (dof / 2.0).cast("double"), (stat / 2.0).cast("double"),
    ).cast("double")


def t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = (df / (df + t * t)).cast("double")
    return F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x, (df / 2.0).cast("double"), F.lit(0.5).cast("double"),
    ).cast("double")


def wilson_interval(n_success: Column, n: Column, z: float = Z95) -> tuple[Column, Column]:
    """Wilson score interval for a proportion; null when n is 0."""
    n = n.cast("double")
    p = n_success.cast("double") / n
    z2 = z * z
    centre = (p + z2 / (2 * n)) / (1 + z2 / n)
    half = (z / (1 + z2 / n)) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    ok = n > 0
    return (
        F.when(ok, F.greatest(F.lit(0.0), centre - half)),
        F.when(ok, F.least(F.lit(1.0), centre + half)),
    )


def wald_interval(n_success: Column, n: Column, z: float = Z95) -> tuple[Column, Column]:
    n = n.cast("double")
    p = n_success.cast("double") / n
    half = z * F.sqrt(p * (1 - p) / n)
    ok = n > 0
    return F.when(ok, F.greatest(F.lit(0.0), p - half)), F.when(ok, F.least(F.lit(1.0), p + half))


def prevalence(df: DataFrame, label: str, success: str = "Abnormal", method: str = "wilson", confidence: float = 0.95) -> DataFrame:
    """Share of rows whose ``label`` equals ``success`` among non-null labels, with its confidence interval."""
    agg = df.agg(
        F.count(F.col(label)).alias("n"),
        F.count_if(F.col(label) == success).alias("n_abnormal"),
    )
    bound = wilson_interval if method == "wilson" else wald_interval
    lo, hi = bound(F.col("n_abnormal"), F.col("n"), NormalDist().inv_cdf((1 + confidence) / 2))
    return agg.select(
        F.col("n").cast("long"), F.col("n_abnormal").cast("long"),
        F.when(F.col("n") > 0, F.col("n_abnormal") / F.col("n")).cast("double").alias("prevalence"),
        lo.cast("double").alias("lower"), hi.cast("double").alias("upper"),
    )


def _long_format(df: DataFrame, variables: list[str], group: str) -> DataFrame:
    """One row per person, variable and non-null value as text (``level``)."""
    unpivoted = df.select(
        F.col(group).alias("grp"),
        F.explode(F.array(*[
            F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level")) for v in variables
        ])).alias("_v"),
    )
    return unpivoted.select("grp", "_v.variable", "_v.level").filter(F.col("level").isNotNull())


def continuous_summary(df: DataFrame, variables: list[str], group: str) -> DataFrame:
    """n, mean and sample SD of each variable per group (null group left out); a group without values has n 0."""
    def one(variable: str, g: str) -> Column:
        x = F.when(F.col(group) == g, F.col(variable).cast("double"))
        sd = F.when(F.count(x) >= 2, F.stddev_samp(x))
        return F.struct(F.lit(variable).alias("variable"), F.lit(g).alias("grp"), F.count(x).alias("n"), F.avg(x).alias("mean"), sd.alias("sd"))

    return df.agg(F.array(*[one(v, g) for v in variables for g in GROUPS]).alias("_rows")).select(F.inline("_rows"))


def categorical_counts(df: DataFrame, variables: list[str], group: str) -> DataFrame:
    """People per variable, level and group, zero cells included, with column percentages.

    Levels are the distinct non-null values among people with a group; every
    level appears once for each group.
    """
    rows = _long_format(df.filter(F.col(group).isin(*GROUPS)), variables, group)
    wide = rows.groupBy("variable", "level").agg(F.array(*[
        F.struct(F.lit(g).alias("grp"), F.count_if(F.col("grp") == g).alias("n")) for g in GROUPS
    ]).alias("_cells"))
    full = wide.select("variable", "level", F.inline("_cells"))
    col_total = F.sum("n").over(Window.partitionBy("variable", "grp"))
    return full.select(
        "variable", "level", "grp", F.col("n").cast("long"),
        F.when(col_total > 0, F.col("n") * 100.0 / col_total).cast("double").alias("pct"),
    )


def for_each_variable(results: DataFrame, variables: list[str]) -> DataFrame:
    """A row for every variable, with nulls where nobody had a value."""
    named = results.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    return named.join(results, "variable", "left")


def welch_t_test(df: DataFrame, variables: list[str], group: str) -> DataFrame:
    """Welch's two-sample t-test per variable, Abnormal minus Normal.

    t, df and the two-sided p-value are null when a group has fewer than two
    values or both variances are 0.
    """
    return welch_from_summary(continuous_summary(df, variables, group), variables)


def welch_from_summary(s: DataFrame, variables: list[str]) -> DataFrame:
    """:func:`welch_t_test` from the table that :func:`continuous_summary` returns."""
    a = s.filter(F.col("grp") == GROUPS[0]).select("variable", F.col("n").alias("n1"), F.col("mean").alias("m1"), F.col("sd").alias("s1"))
    b = s.filter(F.col("grp") == GROUPS[1]).select("variable", F.col("n").alias("n2"), F.col("mean").alias("m2"), F.col("sd").alias("s2"))
    j = for_each_variable(a.join(b, "variable", "full"), variables)
    v1 = F.col("s1") * F.col("s1") / F.col("n1")
    v2 = F.col("s2") * F.col("s2") / F.col("n2")
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((v1 + v2) > 0)
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(v1 + v2))
    dof = F.when(ok, (v1 + v2) * (v1 + v2) / (v1 * v1 / (F.col("n1") - 1) + v2 * v2 / (F.col("n2") - 1)))
    out = j.select("variable", t.cast("double").alias("t"), dof.cast("double").alias("df"))
    return out.withColumn("p_value", F.when(F.col("t").isNotNull(), t_two_sided(F.col("t"), F.col("df"))))


def chi_square_test(counts: DataFrame, yates: bool = True) -> DataFrame:
    """Pearson's chi-square test of independence per variable from full cell counts.

    ``counts`` has ``variable, level, grp, n`` with zero cells present. Yates'
    continuity correction (0.5, never making a term negative) applies to 2x2
    tables. Groups or levels with no people carry no information and are left
    out of the table; everything is null when the degrees of freedom are 0.
    """
    wv = Window.partitionBy("variable")
    row_t = F.sum("n").over(Window.partitionBy("variable", "level"))
    col_t = F.sum("n").over(Window.partitionBy("variable", "grp"))
    cells = counts.select("variable", "level", "grp", "n", row_t.alias("_r"), col_t.alias("_c")) \
        .filter((F.col("_r") > 0) & (F.col("_c") > 0))
    cells = cells.withColumns({
        "_N": F.sum("n").over(wv),
        "_L": F.size(F.collect_set("level").over(wv)),
        "_G": F.size(F.collect_set("grp").over(wv)),
    })
    e = F.col("_r") * F.col("_c") / F.col("_N")
    c = F.when((F.col("_L") == 2) & (F.col("_G") == 2) & F.lit(yates), 0.5).otherwise(0.0)
    dev = F.greatest(F.abs(F.col("n") - e) - c, F.lit(0.0))
    per = cells.groupBy("variable").agg(
        F.sum(dev * dev / e).alias("statistic"),
        F.first("_L").alias("_L"), F.first("_G").alias("_G"),
    )
    dof = ((F.col("_L") - 1) * (F.col("_G") - 1)).cast("int")
    return per.select(
        "variable",
        F.when(dof > 0, F.col("statistic")).cast("double").alias("statistic"),
        F.when(dof > 0, dof).alias("dof"),
    ).withColumn("p_value", F.when(F.col("dof") > 0, chi2_upper_tail(F.col("statistic"), F.col("dof"))))
