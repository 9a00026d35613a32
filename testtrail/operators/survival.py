"""Product-limit curves from one row per day, and the follow-up times they need.

Rows are first counted per curve and day. All that follows works on these counts, of which a
curve has at most one for each day of the longest follow-up, however many people there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from testtrail.functions import recode
from testtrail.operators import entity as E
from testtrail.operators import history as H


def product_limit(rows: DataFrame, by: list[str], weight: Column | None = None) -> DataFrame:
    """The product-limit estimate of each curve in ``by``, one row per day with an event.

    ``rows`` has ``day``, the whole days until the event or the end of follow-up, and ``event``.
    ``at_risk`` counts rows whose event or end is on that day or later, ``events`` those with
    the event that day (sums of ``weight`` if given). ``std_error`` is Greenwood's; it is null
    where ``survival`` is 0. Rows without a day are left out.
    """
    one = F.lit(1) if weight is None else weight
    days = rows.filter(F.col("day").isNotNull()).groupBy(*by, "day").agg(
        F.sum(one).alias("_ended"), F.coalesce(F.sum(F.when(F.col("event"), one)), F.lit(0)).alias("events"),
    )
    later = Window.partitionBy(*by).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = days.withColumn("at_risk", F.sum("_ended").over(later)).filter(F.col("events") > 0)
    # Weighted sums are rounded, and the last event must leave nobody.
    left = F.when(F.col("at_risk") - F.col("events") > F.col("at_risk") * 1e-12, F.col("at_risk") - F.col("events")).otherwise(F.lit(0.0))
    curve = counted.withColumns({
        "survival": F.product(left / F.col("at_risk")).over(so_far),
        "_spread": F.sum(F.when(left > 0, F.col("events") / (F.col("at_risk") * left))).over(so_far),
    })
    error = F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("_spread"))
    return curve.select(*by, F.col("day").cast("int"), "at_risk", "events", "survival", error.alias("std_error"))


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed days, rounded down."""
    return F.floor(H.days_between(start, end)).cast("int")


def first_later_positive(valid: DataFrame, key: str = "PERSON_ID") -> DataFrame:
    """For each entity and UTC day with a test: the next later day with a positive, and the day of the last test.

    Tests are summed up per day first, so an entity has at most one row per calendar day.
    """
    days = E.with_entity(valid, key).groupBy(*E.ENTITY, recode.utc_day(F.col(H.TIME)).alias("collected_day")).agg(F.max(H.RESULT).alias("_any"))
    after = Window.partitionBy(*E.ENTITY).orderBy("collected_day").rowsBetween(1, Window.unboundedFollowing)
    return days.select(
        *E.ENTITY, "collected_day",
        F.min(F.when(F.col("_any") == 1, F.col("collected_day"))).over(after).alias("next_positive"),
        F.max("collected_day").over(E.all_slices()).alias("last_day"),
    )
