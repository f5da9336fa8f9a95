"""metroflux: urban mobility analytics on Spark DataFrames.

The package turns raw transit, taxi, road-speed, fare, fuel and weather feeds
into clean per-station series and compares ridership with each of them.

Layout:
    functions   Column expressions (parsing, time buckets, geometry, name similarity)
    operators   DataFrame -> DataFrame building blocks (deltas, fences, resampling,
                spatial and fuzzy joins, fits)
    sources     Readers of landed feeds and sinks for stored stages
    plans       End-to-end jobs that read the feed tables under a root folder
    streaming   Incremental ingest with Structured Streaming
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
