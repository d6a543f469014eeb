"""Fewer and larger files for a table that micro-batches append to.

Each run writes the batches landed since the last one into a table of their
own, ``<table>_merged``, as one partition named after the last batch in it. The
view ``<table>_compact`` shows these rows and those of newer batches. The landing
table stays whole, so streams and their restarts need not know of any of this.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.schema import READING_COMMENTS
from telemetra.sources.connectors import ensure_table
from telemetra.streaming.batches import BATCH_COLUMN, QUERY_COLUMN, table_location

log = logging.getLogger(__name__)


def _last_batches(spark: SparkSession, table: str) -> dict[str, int]:
    """The last batch of each streaming query, by the table's partitions."""
    last: dict[str, int] = {}
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        query, batch = (part.split("=", 1)[1] for part in row.partition.split("/"))
        last[query] = max(int(batch), last.get(query, -1))
    return last


def _merged(upto: dict[str, int]) -> str:
    """The condition for rows of batches that are merged."""
    return " OR ".join(f"({QUERY_COLUMN} = '{query}' AND {BATCH_COLUMN} <= {batch})" for query, batch in upto.items()) or "false"


def _files(rows: DataFrame) -> tuple[int, int]:
    """Number and bytes of the files that hold rows."""
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    found = files.agg(F.count("*"), F.coalesce(F.sum("file_size"), F.lit(0))).first()
    return found[0], found[1]


def show_compact(spark: SparkSession, table: str, upto: dict[str, int]) -> None:
    """Let the view take the batches ``upto`` those given from the merged files.
    This one step puts them in place of the small ones."""
    columns = ", ".join(name for name in spark.table(table).columns if name not in (QUERY_COLUMN, BATCH_COLUMN))
    spark.sql(
        f"CREATE OR REPLACE VIEW {table}_compact AS SELECT {columns} FROM {table}_merged WHERE {_merged(upto)} "
        f"UNION ALL SELECT {columns} FROM {table} WHERE NOT ({_merged(upto)})"
    )


def compact(spark: SparkSession, table: str, running: bool = True, file_bytes: int = 128 << 20) -> tuple[int, int]:
    """Merge what has landed since the last run into files of about
    ``file_bytes``, and return the number of files behind the view before and after.

    The newest batch of a query waits for the next run while streams are
    ``running``, as a restarted stream writes it again. A run that breaks off
    leaves the view as it was; run again, it replaces what was half done. Runs
    must not overlap.
    """
    ensure_table(
        spark, f"{table}_merged", f"{table_location(spark, table)}-merged", spark.table(table).schema,
        READING_COMMENTS, partition_by=(QUERY_COLUMN, BATCH_COLUMN),
    )
    landed, merged = spark.table(table), spark.table(f"{table}_merged")
    upto = _last_batches(spark, f"{table}_merged")
    before = after = _files(merged)[0] + _files(landed.filter(f"NOT ({_merged(upto)})"))[0]
    for query, newest in _last_batches(spark, table).items():
        last = newest - 1 if running else newest
        batch = F.col(BATCH_COLUMN)
        rows = landed.filter((F.col(QUERY_COLUMN) == query) & (batch > upto.get(query, -1)) & (batch <= last))
        count, size = _files(rows)
        wanted = math.ceil(size / file_bytes)
        if count > wanted:
            rows.drop(QUERY_COLUMN, BATCH_COLUMN).coalesce(wanted).createOrReplaceTempView("landed_batches")
            partition = f"{QUERY_COLUMN} = '{query}', {BATCH_COLUMN} = {last}"
            spark.sql(f"INSERT OVERWRITE {table}_merged PARTITION ({partition}) SELECT * FROM landed_batches")
            upto[query] = last
            after += wanted - count
    show_compact(spark, table, upto)
    log.info("%s: %d files before, %d after", table, before, after)
    return before, after
