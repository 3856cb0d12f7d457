"""Cleans a table of documents for training a language model, and encodes what is left.

Each stage takes (session, documents, folder of the tables) and returns the
documents that go on; the last one returns their token ids.

    python corpus_pipeline.py FOLDER OUTPUT

writes the token ids of FOLDER/documents.parquet to OUTPUT as Parquet.
"""

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from subfunnel.llm.bpe import encode_documents
from subfunnel.llm.contamination import drop_contaminated
from subfunnel.llm.near_duplicates import keep_one_of_each_group
from subfunnel.llm.personal_data import redact_documents
from subfunnel.llm.quality_rules import keep_good_documents
from subfunnel.sources.tables import read_table
from subfunnel.workspace import shared_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passages of the benchmark to speak of."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by tags."""
    return redact_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/subfunnel/corpus/{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
