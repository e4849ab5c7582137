"""A per-city, per-local-day summary from which all three headline reports
follow, so one pass over the readings can feed them all.

Each measure keeps count, mean, population M2 (sum of squared deviations),
min and max per day.  Days merge into months around the month's own mean,
M2 = sum(M2_d + n_d * (mean_d - mean)^2), so no large sums are subtracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.seasons import MIDDAY_HOURS, SEASONS, exact, exact_gap, season_of


def daily_summary(facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``country, city, year, month, day`` with clear hours, per-measure day
    statistics and the midday temperature sum and count."""
    aggs = [F.sum("is_clear").alias("hours")]
    for m in measures:
        aggs += [F.count(m).alias(f"{m}_n"), F.avg(m).alias(f"{m}_mean"),
                 (F.var_pop(m) * F.count(m)).alias(f"{m}_m2"),
                 F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    midday = F.col("hour").between(*MIDDAY_HOURS)
    reading = exact(F.when(midday, F.col("temperature")))
    aggs += [F.sum(reading).cast("decimal(24,12)").alias("midday_sum"), F.count(reading).alias("midday_n")]
    return facts.groupBy("country", "city", "year", "month", "day").agg(*aggs)


def monthly_statistics_from_days(days: DataFrame, keys: Sequence[str], measures: Sequence[str],
                                 keep_empty: bool = False) -> DataFrame:
    """``measure, keys, mean, min, max, stddev`` merged from day summaries.

    ``keep_empty`` also returns groups without a value, with null statistics.
    """
    means = days.groupBy(*keys).agg(*[
        F.try_divide(F.sum(F.col(f"{m}_n") * F.col(f"{m}_mean")), F.sum(f"{m}_n")).alias(f"{m}__mean") for m in measures])
    aggs = []
    for m in measures:
        off = F.col(f"{m}_mean") - F.col(f"{m}__mean")
        aggs += [F.sum(f"{m}_n").alias(f"{m}__n"), F.max(f"{m}__mean").alias(f"{m}__avg"),
                 F.sum(F.col(f"{m}_m2") + F.col(f"{m}_n") * off * off).alias(f"{m}__m2"),
                 F.min(f"{m}_min").alias(f"{m}__min"), F.max(f"{m}_max").alias(f"{m}__max")]
    wide = days.join(means, list(keys)).groupBy(*keys).agg(*aggs)
    rows = []
    for m in measures:
        n = F.col(f"{m}__n")
        rows.append(F.struct(F.lit(m).alias("measure"), n.alias("n"), F.col(f"{m}__avg").alias("mean"),
                             F.col(f"{m}__min").alias("min"), F.col(f"{m}__max").alias("max"),
                             F.when(n > 1, F.sqrt(F.col(f"{m}__m2") / (n - 1))).alias("stddev")))
    return (wide.select(*keys, F.explode(F.array(*rows)).alias("_m"))
            .where(F.lit(keep_empty) | (F.col("_m.n") > 0))
            .select(F.col("_m.measure").alias("measure"), *keys,
                    *[F.col(f"_m.{c}").alias(c) for c in ("mean", "min", "max", "stddev")]))


def season_gaps_from_days(days: DataFrame, years: Sequence[int] | None = None,
                          unpaired: str = "drop") -> DataFrame:
    """``year, country, city, gap`` from the midday sums of day summaries."""
    season = season_of(F.col("month"), SEASONS)
    df = days.where(season.isNotNull() & (F.col("midday_n") > 0))
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    wide = df.groupBy("year", "country", "city").agg(
        *[F.sum(F.when(season == label, F.col(f"midday_{name}"))).alias(f"{name}{label}") for label in (1, 2) for name in ("sum", "n")])
    gap = exact_gap(*[F.col(c) for c in ("sum1", "n1", "sum2", "n2")], unpaired)
    return wide.select("year", "country", "city", gap.alias("gap")).where("gap is not null")
