"""Convert raw documents to packed training sequences in five stages, each materialized to Parquet.

Every stage takes the session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.frames import read_corpus_table
from shelfrank.llm.jaccard_join import drop_near_duplicates
from shelfrank.llm.language import fit_language_model, filter_by_language
from shelfrank.llm.line_dedup import dedup_lines
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.queries import LANGUAGE_VOCABULARY, TRAINING_TOKENIZER
from shelfrank.llm.tokenizing import resolve_vocabulary_path
from shelfrank.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled documents and drop low-confidence documents."""
    return filter_by_language(
        docs, fit_language_model(docs, resolve_vocabulary_path(LANGUAGE_VOCABULARY))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first, then drop blank documents."""
    deduped_df = dedup_lines(docs, count_column=None).filter(F.col("text").rlike(r"\S"))
    with_length_df = deduped_df.withColumn("n_chars", F.length("text"))
    return with_length_df.to(docs.schema.toNullable())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs, copy_column=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per segment with its ids."""
    return pack_documents(docs, resolve_vocabulary_path(TRAINING_TOKENIZER))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
