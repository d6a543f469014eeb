"""Preparing a text corpus for training, from raw documents to token ids.

Each stage takes (spark, documents, tables_dir) and returns a table that is
written and read again as the documents of the next stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.benchmarks import find_benchmark_items
from telemetra.llm.lines import drop_shared_lines
from telemetra.llm.pieces import encode_pieces
from telemetra.llm.quality import quality_model, score_quality
from telemetra.llm.similar import similar_documents
from telemetra.sources.tables import read_table
from telemetra.sources.workspace import run_dir


def _copies(docs: DataFrame) -> DataFrame:
    """The ids of all but one document, that with the smallest id, of each
    group of near duplicates."""
    return similar_documents(docs).where("component != id").select(F.col("id").alias("doc_id"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the labelled ones tell to be poor text."""
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where("score >= 0.3").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that ten or more different texts share. Near duplicates count
    as one text, and a text made of such lines alone stays whole, so that no
    text is lost in all its copies."""
    kept = drop_shared_lines(docs, copies=_copies(docs), keep_emptied=True)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the
    smallest id."""
    return docs.join(_copies(docs), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark")).where("size(leaks) = 0").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids, which give the text back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, path).select(*docs.columns, "n_tokens", "token_ids")


STAGES = [
    ("quality", keep_good_texts),
    ("common lines", drop_common_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents. What each stage returns is kept in
    the shared work folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
