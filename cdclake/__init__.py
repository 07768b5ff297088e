"""cdclake: change-data-capture ingestion and enrichment as Spark jobs.

The library loads incoming CSV lines into keyed tables, turns table versions into
change events, encodes and decodes those events as schema-versioned framed Avro
records, enriches them, and appends the results to analytical tables through
restartable Structured Streaming queries.  Every step is a DataFrame job.

Subpackages:

* ``functions``  column expressions (bands, casts, Avro framing and encoding)
* ``sources``    tables, CSV lines, the topic archive and the schema catalog
* ``operators``  decoding, change derivation, keyed loading, audits, sketches
* ``sinks``      idempotent lake tables, keyed-table replacement, export
* ``streaming``  micro-batch jobs over the topic store
* ``plans``      the named jobs, each a function of (spark, tables_dir)
"""

__version__ = "0.1.0"
