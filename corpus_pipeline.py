"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of the standard tables.
All stages but the last preserve the document schema. See each stage's operator for how it handles edge cases.
Texts of any length are processed without truncation, using up to about 30 times their size in memory.
Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.mixing import mix_documents
from pricelens.llm.near_duplicates import drop_near_duplicates
from pricelens.llm.queries import (
    MIN_QUALITY,
    RECIPE,
    build_packed_pieces,
    train_quality_model,
    read_corpus_table,
)
from pricelens.llm.substrings import remove_duplicate_spans
from pricelens.llm.words import WORD
from pricelens.workspace import new_temp_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents with no words."""
    return train_quality_model(spark, docs, sf_dir).keep_good(docs, MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in an earlier document, update ``n_chars``, and drop documents left with no words."""
    deduped_docs = remove_duplicate_spans(docs, with_counts=False).filter(
        F.col("text").rlike(WORD)
    )
    return deduped_docs.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ``doc_id``."""
    return mix_documents(docs, RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including repeated documents, and return the packed sequence pieces with their ids."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet under a new ``output`` folder."""
    output = output or new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}", compression="zstd")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
