"""Small input tables built inside tests.  All rows are invented for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from meteolake.sources.tables import SCHEMAS

DEFAULT_ZONES = [("Alpha", "US", "America/New_York"), ("Beta", "US", "America/Los_Angeles"),
                 ("Gamma", "IL", "Asia/Jerusalem")]


def utc(s: str) -> datetime:
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def obs(datetime_text, city, temperature="280", pressure="1000", humidity="50",
        description="few clouds", received=None):
    """One feed row; ``received`` defaults to the reading time plus nothing."""
    return (datetime_text, city, temperature, pressure, humidity, description,
            utc(received or datetime_text))


def write_tables(spark, observations=(), zones=DEFAULT_ZONES, attributes=(), gazetteer=()) -> str:
    """Writes the given rows as the four input tables of a fresh folder."""
    root = tempfile.mkdtemp(prefix="meteolake-test-")
    data = {"observations": observations, "city_zones": zones, "city_attributes": attributes,
            "gazetteer": gazetteer}
    for name, rows in data.items():
        spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root
