"""Turn a corpus of documents into training sequences.

Low-quality documents go first, then all but one of each group of similar documents, then passages that
several of the rest hold; what is left is packed. Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.jaccard import similar_documents
from wardstat.llm.jobs import held_out, tokenizer_file
from wardstat.llm.packing import pack_documents
from wardstat.llm.passages import remove_repeated_passages
from wardstat.llm.quality import score, train
from wardstat.sources.tables import new_run_dir, read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model = train(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    return score(docs, model).filter("predicted = 1").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of similar ones."""
    found = similar_documents(docs).filter("doc_id <> group_id").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that also stand elsewhere; the others keep their text as it is."""
    cut = remove_repeated_passages(docs, tidy=False)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_quality),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, writing each one's result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
