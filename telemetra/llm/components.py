"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.sources.workspace import ensure_checkpoint_dir


#: Links that one task handles.
TASK_LINKS = 500_000


def _hung(links: DataFrame, upward: bool, tasks: int) -> DataFrame:
    """Hang the neighbours of each node on the smallest node among them and
    itself: its larger neighbours (``upward``), or itself and its smaller ones."""
    both = links.select("a", "b") if not upward else links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).coalesce(tasks)
    if upward:
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return hung.where("a > b").coalesce(tasks).distinct().coalesce(tasks)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    that has a link in ``links`` (two columns of one type, without nulls).

    Rounds of re-hanging nodes on ever smaller ones end when all hang on the
    smallest; their number grows with the logarithm of the longest chain. Each
    round is checkpointed to the shared folder, in as many parts as the links
    need. A node with very many links is split over tasks by the adaptive skew
    join.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    tasks = 1 + links.count() // TASK_LINKS
    links = links.coalesce(tasks)
    state = None
    while True:
        links = _hung(_hung(links, True, tasks), False, tasks).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
