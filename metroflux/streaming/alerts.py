"""Alerts on turnstile counters that run backwards or jump, while readings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.plans import counter_store, ridership
from metroflux.session import stage_path
from metroflux.sources import sinks
from metroflux.sources.feeds import turnstile_readings
from metroflux.sources.tables import TURNSTILE_SCHEMA, table_path
from metroflux.streaming.ingest import landed, run

#: More people than this don't pass a turnstile between two readings.
MOST_PER_READING = 100_000

ALERTS = (
    "source_file string, line_number long, ca string, unit string, scp string, station string, reading_at timestamp_ntz, "
    "previous_at timestamp_ntz, delent long, delex long, kind string, month string"
)
COLUMNS = [c.split(" ")[0] for c in ALERTS.split(", ")]


def alerts_of(deltas: DataFrame, most: int = MOST_PER_READING) -> DataFrame:
    """The deltas that no working counter gives, with ``kind``: ``back`` where one is below 0, else ``jump`` where one is above ``most``."""
    kind = F.when(F.least("delent", "delex") < 0, "back").when(F.greatest("delent", "delex") > most, "jump")
    return deltas.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def watch_counters(spark: SparkSession, source: str, base: str, most: int = MOST_PER_READING) -> None:
    """Read what has landed in ``source`` and keep the alerts under ``base`` up to date.

    Device state lies in the counter store, by month. Each micro-batch replaces the alerts
    of the months whose deltas it changes, so a late reading withdraws or corrects alerts
    that it proves wrong, and a batch that is replayed after a stop changes nothing.
    """

    def merge(batch: DataFrame, _: int) -> None:
        changed = counter_store.add_readings(turnstile_readings(batch), f"{base}/counters")
        if changed:
            deltas = counter_store.read_deltas(batch.sparkSession, f"{base}/counters", changed)
            sinks.replace_partitions(alerts_of(deltas, most).select(*COLUMNS), f"{base}/alerts", "month", changed)

    sinks.ensure_table(spark, f"{base}/alerts", ALERTS, ["month"])
    rows = landed(spark, source, TURNSTILE_SCHEMA, merged=True)
    run(rows.writeStream.foreachBatch(merge).option("checkpointLocation", f"{base}/checkpoint"))


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    return sinks.read_partitions(spark, f"{base}/alerts", ALERTS, "month", never_null="kind").drop("month")


def stream_counter_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Watch the landed turnstile table as a stream, stop, restart, and return the alerts that stand."""
    base = out or stage_path(spark, "counter_alerts")
    for _ in range(2):
        watch_counters(spark, table_path(root, "turnstile_readings"), base)
    return read_alerts(spark, base)


# ---------------------------------------------------------------- reference SQL

COUNTER_ALERTS_SQL = "WITH " + ridership.READINGS_CTE + """,
timed AS (
  SELECT *, lag(reading_at) OVER (PARTITION BY ca, unit, scp ORDER BY reading_at, source_file, line_number) AS previous_at
  FROM ordered
)
SELECT source_file, line_number, ca, unit, scp, station, reading_at, previous_at, delent, delex,
       CASE WHEN delent < 0 OR delex < 0 THEN 'back' ELSE 'jump' END AS kind
FROM timed WHERE delent IS NOT NULL AND delex IS NOT NULL
  AND (delent < 0 OR delex < 0 OR delent > 100000 OR delex > 100000)
"""
