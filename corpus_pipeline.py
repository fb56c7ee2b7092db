"""From raw documents to token ids, in five stages.

Texts of poor quality go first, then all but one of each group of similar texts,
then documents that hold benchmark passages. Personal data is masked in what is
left, which is then encoded. Each stage reads the table that the one before it
wrote, so a failed run can go on from the last table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from freightlens.llm import decontamination, jaccard_join, pieces, pii, quality_model
from freightlens.session import job_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = quality_model.corpus_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_model.keep_good(docs, model)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pii.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pieces.encode_texts(docs, pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)))


STAGES = [
    ("quality", keep_good_texts),
    ("similar texts", keep_one_of_similar_texts),
    ("benchmark texts", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a folder and return the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        result = stage(spark, docs, sf_dir)
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
