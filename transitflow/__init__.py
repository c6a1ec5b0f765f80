"""Spark-native analytics for public-transport trip records.

The package reads raw trip files in batch or as a stream, repairs clock
times, derives calendar parts, durations, delay classes and peak labels,
summarises routes, generates synthetic trips, and plans file retention.
Everything is expressed as lazy DataFrame transformations so that Catalyst
and adaptive query execution choose the physical plan.

Layout:

- ``functions``: ``Column -> Column`` helpers (clocks, labels, draws).
- ``sources``: table and CSV readers and writers, zone listings, run folders.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: runnable jobs taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over raw trip files.
"""

__version__ = "0.1.0"

from transitflow.operators.enrich import enrich_trips
from transitflow.operators.summary import route_summary
from transitflow.sources.csv_files import read_trip_file, read_trips

__all__ = ["enrich_trips", "route_summary", "read_trip_file", "read_trips"]
