"""pulsewatch: heartbeat monitoring on Spark.

Services publish small JSON events to an event topic. pulsewatch decodes them,
detects when a source falls silent for longer than a threshold, turns every
silence into an alert, delivers alerts to an incident webhook and keeps events
and alerts in date-partitioned tables with retention, ready for Spark SQL.

Everything is expressed with DataFrames and Structured Streaming, so the same
detection runs over stored history (batch replay) and over live streams.

Layout:

* ``functions`` - column expressions: epoch-millisecond time, strict JSON
  decoding, alert text, delivery outcome.
* ``operators`` - DataFrame -> DataFrame building blocks: record
  de-duplication, consecutive gaps and gap-based runs that stay parallel
  when one source holds a large share of all rows.
* ``sources`` - readers for the landed topics and the event/alert tables.
* ``plans`` - the batch reports and jobs, each a function of
  ``(spark, tables_dir)``.
* ``streaming`` - the continuous jobs (detection, ingest, delivery) with
  checkpointed, restartable sinks.
"""

__version__ = "0.1.0"
