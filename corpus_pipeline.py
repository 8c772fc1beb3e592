"""From raw documents to training tokens in five stages.

Every stage takes all documents that the one before it kept.  The first four
return the columns of ``documents`` unchanged; the last returns the tokens.
``run`` writes each stage's result as Parquet under the cluster's shared
folder and reads it back, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, decontamination, language, quality_rules, similar_texts
from sluice.llm.common import stored
from sluice.session import load_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language is uncertain."""
    return language.keep_identified(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the weighted votes of the quality rules make bad."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of equal or similar texts."""
    return similar_texts.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, load_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    path = byte_bpe.default_rank_path()
    encode, decode = byte_bpe.encoder(spark, path), byte_bpe.decoder(spark, path)
    encoded = docs.select("doc_id", "text", encode(F.col("text")).alias("ids"))
    whole = decode(F.col("ids")) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", byte_bpe.token_count(F.col("ids")).alias("n_tokens"), "ids", whole.alias("decodes"))


STAGES = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
