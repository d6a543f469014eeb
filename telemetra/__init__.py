"""Sensor telemetry on Spark.

Temperature and humidity boards post comma-separated messages to a broker; this
package turns those messages into a typed readings table and runs the fleet's
data work over it with built-in Spark operators:

* ``functions`` - column expressions (payload grammar, CRC-8, psychrometry,
  zone-free time arithmetic, strict base64).
* ``operators`` - ``DataFrame -> DataFrame`` transforms shared by batch and
  streaming jobs.
* ``sources`` - table loading, message sources, sinks and catalog tables.
* ``streaming`` - Structured Streaming jobs (ingest, drain, monitors).
* ``plans`` - named jobs over a folder of Parquet tables, each a function of
  ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
