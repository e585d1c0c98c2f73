"""Named queries. Each applies one operator to a full table in a directory of ``<name>.parquet`` tables.

Queries that train a model hold out one fold of the documents, selected by a checksum of the id, and
flag it as ``held_out``. Documents with a null id belong to neither the training nor the holdout set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.llm.decontamination import flag_contamination
from bibliomill.llm.html_extraction import extract_main_text
from bibliomill.llm.language import fit_language_id_model, identify_language
from bibliomill.llm.line_dedup import remove_repeated_lines
from bibliomill.llm.mixing import mix_sources
from bibliomill.llm.quality import fit_quality_model, score_quality
from bibliomill.llm.simhash import near_duplicate_groups
from bibliomill.llm.suffix_tree import fit_suffix_tree, score_texts
from bibliomill.llm.toxicity import fit_lexicon, score_toxicity
from bibliomill.llm.vector_search import (
    build_approximation_file,
    quantize,
    top_k_search,
)
from bibliomill.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
QUERY_SAMPLE_INTERVAL = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on three quarters of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_holdout = _is_in_fold(4, 2)
    scored = score_toxicity(docs, fit_lexicon(docs, labels.filter(~is_holdout)))
    return scored.select(
        "doc_id",
        _holdout_flag(is_holdout),
        *_prediction_columns("toxicity", TOXICITY_THRESHOLD),
        "toxic_hits"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _is_in_fold(5, 0)
    predicted = identify_language(docs, fit_language_id_model(docs.filter(~is_holdout)))
    return predicted.select(
        "doc_id",
        _holdout_flag(is_holdout),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained on four fifths of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _is_in_fold(5, 1)
    tree = fit_suffix_tree(docs.filter(~is_holdout))
    return score_texts(docs, tree).select(
        "doc_id",
        _holdout_flag(is_holdout),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        F.col("lm_score").alias("score"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the overlap size and top matching item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "n_items", "overlap_words", "top_item_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without line sequences that occurred earlier in the corpus."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        "removed_lines",
        F.length("text").cast("bigint").alias("n_chars"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on two thirds of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_holdout = _is_in_fold(3, 1)
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~is_holdout)))
    return scored.select(
        "doc_id",
        _holdout_flag(is_holdout),
        *_prediction_columns("quality_score", QUALITY_THRESHOLD)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the 10 other embeddings with the highest quantized inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_search(
        build_approximation_file(vectors),
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def _is_in_fold(num_folds: int, fold_index: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold_index


def _holdout_flag(is_holdout: Column) -> Column:
    return F.coalesce(is_holdout, F.lit(False)).alias("held_out")


def _prediction_columns(score_col: str, threshold: float) -> tuple[Column, Column]:
    return F.col(score_col).alias("score"), (F.col(score_col) >= threshold).cast(
        "int"
    ).alias("predicted")
