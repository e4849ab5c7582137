"""meteolake: hourly weather observations as Spark DataFrame jobs.

The package turns a raw feed of per-city weather deliveries into current,
localized readings and answers climate questions over them (clear-sky
cities, country monthly statistics, seasonal temperature gaps, and more).

Layout:

* ``functions`` -- column expressions (parsing, rescaling, local time, geodesy)
* ``sources``   -- readers for the feed, city tables and wide measure files
* ``sinks``     -- report writers and store exports
* ``operators`` -- DataFrame-in, DataFrame-out building blocks
* ``plans``     -- complete jobs, one function per report or query
* ``streaming`` -- Structured Streaming jobs over the same feed
"""

__version__ = "0.1.0"
