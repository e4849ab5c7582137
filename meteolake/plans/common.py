"""Shared first stages of the batch jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.dimension import city_dimension, localize
from meteolake.operators.readings import MEASURES, current_readings, prefilter_utc, widen_months
from meteolake.sources.tables import read_city_zones, read_observations


def localized_facts(spark: SparkSession, input_dir: str, measures: Iterable[str] = MEASURES,
                    condition: str | None = "flag", *, months: Iterable[int] | None = None,
                    utc_from: str | None = None, utc_until: str | None = None,
                    zero_is_missing: bool = True, observations: DataFrame | None = None,
                    zones: DataFrame | None = None) -> DataFrame:
    """Current readings with country, zone, local time and calendar fields.

    ``months`` keeps only those local months; the matching UTC months are
    filtered before the shuffle.  ``utc_from``/``utc_until`` bound the raw
    reading time and reach the Parquet scan.  ``observations``/``zones``
    override the tables read from ``input_dir``.
    """
    obs = observations if observations is not None else read_observations(spark, input_dir)
    zones = zones if zones is not None else read_city_zones(spark, input_dir)
    obs = prefilter_utc(obs, utc_from, utc_until)
    current = current_readings(obs, measures, condition, zero_is_missing=zero_is_missing,
                               utc_months=widen_months(months) if months else None)
    facts = localize(current, city_dimension(zones))
    if months:
        facts = facts.where(F.col("month").isin(sorted(set(months))))
    return facts
