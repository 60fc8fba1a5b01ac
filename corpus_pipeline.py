"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as Parquet, and
returns documents with the same columns; the last returns where each piece of
text lies in the training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.decontamination import benchmark_hits
from fleetspark.llm.language import UNKNOWN, fit_languages, language
from fleetspark.llm.line_dedup import without_repeated_lines
from fleetspark.llm.near_duplicates import without_near_duplicates
from fleetspark.llm.packing import pack_documents
from fleetspark.llm.storage import shared_folder
from fleetspark.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language.  Without labelled texts to learn from, all stay."""
    model = fit_languages(docs)
    return docs.where(language(F.col("text"), model)["lang_pred"] != UNKNOWN) if model.names else docs


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that occur earlier in the corpus, and documents of which nothing is left."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one."""
    return docs.where(F.size(benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; each stage's result stays in the shared folder."""
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
