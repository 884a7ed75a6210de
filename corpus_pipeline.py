"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, stored as Parquet:

1. quality rules with thresholds per language and source; documents that fail go
2. importance resampling towards labelled good documents; unlike ones go
3. near-duplicate removal; one document of each class stays
4. personal data is replaced by markers
5. the texts are tokenized and packed into sequences of fixed length, with their token ids
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import importance, near_duplicates, packing, personal_data, quality_rules
from hirescope.session import run_dir


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def filter_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return importance.resample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Markers change a text's length, so ``n_chars`` is counted again."""
    clean = personal_data.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.training_sequences(docs)


STAGES = [
    ("quality rules", filter_by_rules),
    ("quality classifier", filter_by_classifier),
    ("near-duplicate removal", remove_near_duplicates),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result of each is written below the shared folder."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
