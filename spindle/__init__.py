"""spindle: batch enrichment and event-topic filtering as Spark jobs.

The package has two halves that share one set of conventions:

* Scan files (comma-separated text lines) are parsed positionally, joined to an
  asset inventory by key and rendered as one row per inventory line.
* Endpoint actions arrive on a topic as bare Avro datums of five strings; they are
  decoded, windowed, filtered by an indicator predicate (or any SQL text) and
  re-encoded for an output topic.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so plans stay inside Catalyst and whole-stage code generation.
"""

__version__ = "0.1.0"
