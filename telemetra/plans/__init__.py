"""Named jobs over a folder of telemetry tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (``messages``, ``readings``,
``sensor_frames``, ``publish_requests``; see ``telemetra.sources.tables``).
Jobs that write (tables, folders, streams) write under the session's shared
checkpoint folder and return what they wrote, read back. Some modules carry
DuckDB SQL that states what a job returns, for tests.
"""
