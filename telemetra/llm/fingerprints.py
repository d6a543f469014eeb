"""Document fingerprints: the smallest hashes of a text's word runs.

A fingerprint is a sorted array of the K smallest distinct hashes of the runs
of five words in a text. Two of them tell how alike the texts are, and the
fingerprint of joined texts comes from those of the parts. All functions take
and give columns and run inside Spark's own expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemetra.sources.tables import read_table
from telemetra.sources.workspace import ensure_checkpoint_dir

#: Hashes kept. Texts with fewer runs are compared exactly; for others the
#: standard error of a resemblance is 0.03 at most.
K = 256
WORDS = 5
_BLANK = " \t\n\x0b\x0c\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once for all its uses."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(text: Column, k: int = K) -> Column:
    """The fingerprint of a text. Letters are lower-cased and words end at
    ASCII white space. A text under five words is one run; null and blank
    texts have an empty fingerprint."""
    plain = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_BLANK))
    words = F.transform(F.split(plain, r"[\x09-\x0D ]+"), lambda word: F.xxhash64(word))

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + step) for step in range(WORDS))))

    smallest = F.slice(F.sort_array(F.array_distinct(_let(words, runs))), 1, k)
    return F.when(plain == "", F.expr("cast(array() as array<bigint>)")).otherwise(smallest)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two texts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """The estimated share of runs that two texts have in common, 0 to 1: how
    many of the smallest hashes of both together are found in each. Two empty
    texts are alike (1)."""
    common = _let(merged(a, b, k), lambda both: F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(common)


def distinct_runs(a: Column, k: int = K) -> Column:
    """The estimated number of distinct runs; exact below ``k``."""
    share = (F.get(a, F.lit(k - 1)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """The estimated share of the runs of ``a`` that ``b`` has too; 1 if
    ``a`` is empty."""
    alike = resemblance(a, b, k)
    common = alike / (1 + alike) * (distinct_runs(a, k) + distinct_runs(b, k))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(common / distinct_runs(a, k), F.lit(1.0)))


def written(a: Column) -> Column:
    """A fingerprint as text: base64 of its hashes, 8 bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")))


def following(ids: DataFrame) -> DataFrame:
    """Each value of a column of distinct values with the next smaller one as
    ``next``; the smallest is followed by the largest.

    The values are dealt out by range, so each task orders its own, and only
    the largest value of each range is compared across tasks.
    """
    ensure_checkpoint_dir(ids.sparkSession)
    (name,) = ids.columns
    ranged = ids.repartitionByRange(name).withColumn("range", F.spark_partition_id()).checkpoint()
    tops = ranged.groupBy("range").agg(F.max(name).alias("top"))
    downward = Window.orderBy(F.desc("range"))
    largest = F.max("top").over(downward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    tops = tops.select("range", F.coalesce(F.lead("top").over(downward), largest).alias("top"))
    inside = F.lead(name).over(Window.partitionBy("range").orderBy(F.desc(name)))
    return ranged.withColumn("next", inside).join(tops, "range").select(name, F.coalesce("next", "top").alias("next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well do fingerprints tell an edited text from another one? Each
    document is compared with a version whose second half is overwritten with
    the start of the next document (by descending id), and with that document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = following(documents.select("doc_id"))
    # Both joins read the documents dealt out by id, which Spark shuffles once.
    following_texts = order.withColumnRenamed("doc_id", "before").join(documents, F.col("next") == documents["doc_id"])
    following_texts = following_texts.select("before", F.col("text").alias("next_text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    prints = (
        documents.join(following_texts, F.col("doc_id") == F.col("before"))
        .withColumn("edited", edited)
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("own"),
            fingerprint(F.col("edited")).alias("changed"),
            fingerprint(F.col("next_text")).alias("following"),
        )
    )
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("own")).alias("fingerprint"),
        written(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("following")).alias("near_next"),
        distinct_runs(F.col("own")).alias("n_runs"),
    )
