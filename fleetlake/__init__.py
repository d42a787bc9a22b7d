"""fleetlake: device telemetry ingest and daily rollups on Apache Spark.

Batches of JSON readings are validated and landed as JSON Lines under the UTC
day they arrived; a daily job cleans each day's readings, rolls them up per
device and upserts the result into a Parquet summary table partitioned by
day.  Everything runs as DataFrame and Structured Streaming plans.

Subpackages:

* ``functions`` - column expressions (time parsing, ISO text, value coercion,
  the exact two-place mean, JSON lines, process dates);
* ``operators`` - DataFrame transforms (validation, rollup, merge, audits);
* ``sources`` - stored payloads, the raw lake and the summary table;
* ``plans`` - end-to-end jobs (ingest, daily run, backfill, launch-log replay);
* ``streaming`` - the streaming ingest.
"""

__version__ = "0.1.0"
