"""Command line: ``python -m meteolake publish --input DIR --output DIR``.

Runs the whole batch job (all reports, one JSON Lines file each) in a new
Spark session, or lands the feed, merges it into a current-readings table, or
validates the city tables.
"""

from __future__ import annotations

import argparse

from meteolake.plans import geography, publish
from meteolake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meteolake")
    parser.add_argument("command", choices=["publish", "land", "merge", "validate"])
    parser.add_argument("--input", required=True, help="folder with observations.parquet and the city tables")
    parser.add_argument("--output", help="output folder (a table path for merge)")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "publish":
        publish.publish_reports(spark, args.input, args.output).show(truncate=False)
    elif args.command == "land":
        print(publish.land_observations(spark, args.input, args.output).count(), "rows landed")
    elif args.command == "merge":
        print(publish.merge_observation_deliveries(spark, args.input, args.output).count(), "current readings")
    else:
        geography.validate_city_tables(spark, args.input).show(truncate=False)


if __name__ == "__main__":
    main()
