"""Full-table queries that run the corpus operators with their production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.frames import read_corpus_table
from shelfrank.llm.jaccard_join import JaccardSettings, cluster_near_duplicates
from shelfrank.llm.language import fit_language_model, identify_languages
from shelfrank.llm.licenses import COMMON_NOTICES, scan_licenses
from shelfrank.llm.line_dedup import dedup_lines
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.neighbours import find_nearest_neighbours
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.tokenizing import resolve_vocabulary_path
from shelfrank.llm.toxicity import fit_toxicity_model, score_toxicity

TRAINING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings
    )


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all documents with exact and near duplicates of earlier lines removed."""
    deduplicated = dedup_lines(read_corpus_table(spark, tables_dir, "documents"))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    return cluster_near_duplicates(
        documents, JaccardSettings(shingle_words=3, threshold=0.9)
    )


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
                                    FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM words WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(other) AS component_id, count(*) AS component_size
FROM reached r GROUP BY doc_id"""


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. The third flagged `held_out` is excluded from training."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    held_out = _in_fold(1, n_folds=3)
    model = fit_language_model(
        documents.filter(~held_out), resolve_vocabulary_path(LANGUAGE_VOCABULARY)
    )
    predictions = identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity. The quarter flagged `held_out` is excluded from training."""
    documents, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, n_folds=4)
    scored = score_toxicity(
        documents, fit_toxicity_model(documents, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    pieces = pack_documents(documents, resolve_vocabulary_path(TRAINING_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, tables_dir, "documents"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's exact matches of common licenses and the labels of all its notices.

    `score` is the document's highest notice score, or 0 if it has no notices.
    """

    def concat_labels(notices_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{notices_col}.label")), ",")

    scanned = scan_licenses(read_corpus_table(spark, tables_dir, "documents"))
    exact_matches = F.filter(
        "notices", lambda x: (x.edits == 0) & x.phrase.isin(*COMMON_NOTICES)
    )
    return scanned.withColumn("base", exact_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
