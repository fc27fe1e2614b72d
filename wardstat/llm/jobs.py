"""Jobs over the tables of a text corpus: each reads its tables from a folder and applies one operation.

Tokenizer files are taken from the folder in the environment variable TOKENIZER_DIR unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import toxicity
from wardstat.llm.fingerprints import fingerprint_edits
from wardstat.llm.jaccard import similar_documents
from wardstat.llm.lexical import rank_documents
from wardstat.llm.main_text import extract_main_text
from wardstat.llm.packing import pack_documents
from wardstat.llm.passages import remove_repeated_passages
from wardstat.llm.pieces import encode_pieces
from wardstat.llm.quality import score, train
from wardstat.llm.suffixes import remove_repeated_text
from wardstat.llm.token_counts import count_tokens
from wardstat.llm.vectors import near_equal_vectors
from wardstat.sources.tables import read_table

TOKEN_LIMIT = 512


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is in the quarter by id that no classifier learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeats of 200 bytes, runs removed, and what is left, hashed."""
    found = remove_repeated_text(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def near_equal_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: links at a cosine of 0.98 within its label, its component, and whether it is kept."""
    return near_equal_vectors(read_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of 35 words, and what is left, hashed."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: its main text and that text's length."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece of a document: where it stands in which training sequence."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether it is over the limit of 512 tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def text_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its SentencePiece ids, and whether they decode to the text."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a quality score by a classifier that has not seen the labels of the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of equal texts, its group of similar ones, and its number of links."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited text, and how alike they are."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark item: the ten documents that match its words best, which may have leaked it."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: a toxicity score by a classifier that has not seen the labels of the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
