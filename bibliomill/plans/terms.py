"""Queries for text preprocessing, TF-IDF model fitting and vectorization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.functions import headers, text
from bibliomill.jobs.similarity import ModelStore
from bibliomill.operators import tfidf
from bibliomill.plans import inputs
from bibliomill.session import cached, materialize
from bibliomill.sources.tables import read_text_table


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's body with the header and footer removed."""
    return _derive_book_columns(spark, data_dir, body=text.strip_boilerplate("text"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each book's body, keeping only ASCII letters and whitespace."""
    return _derive_book_columns(
        spark, data_dir, normalized=text.normalize_text(text.strip_boilerplate("text"))
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each normalized body on whitespace, keeping stop words."""
    return normalize_text(spark, data_dir).select(
        "file_path", text.tokenize("normalized").alias("tokens")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each book's tokens."""
    return tokenize(spark, data_dir).select(
        "file_path", text.remove_stop_words("tokens").alias("terms")
    )


def book_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's body length, term count and the ordered terms used for similarity scoring."""
    bodies = strip_boilerplate(spark, data_dir).withColumn("terms", text.terms("body"))
    return bodies.selectExpr(
        "file_path",
        "bigint(length(body)) AS body_chars",
        "bigint(size(terms)) AS term_count",
        "terms",
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent terms with a document frequency of at least two."""
    return _fit_book_vocabulary(spark, data_dir).drop("idf")


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each vocabulary term."""
    return _fit_book_vocabulary(spark, data_dir).select("term", "idf")


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the TF-IDF model and save it for downstream jobs."""
    return _build_model_store(spark, data_dir).vocabulary()


def vocabulary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary per declared language so the dominant language cannot displace the others' terms."""
    books = inputs.books(spark, data_dir).withColumn(
        "language", headers.language("text")
    )
    return tfidf.fit_vocabulary(
        tfidf.tokenize_books(books.filter(F.col("language") != "")), by=["language"]
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's L2-normalized TF-IDF vector, one row per term."""
    return tfidf.postings(tfidf.vectorize_once(inputs.books(spark, data_dir)))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each vocabulary term per book."""
    return tfidf_vectors(spark, data_dir).select("file_path", "term", "tf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unnormalized TF-IDF weights (term frequency times IDF)."""
    return tfidf_vectors(spark, data_dir).select("file_path", "term", "tfidf")


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each book's TF-IDF weights to unit L2 norm."""
    return tfidf_vectors(spark, data_dir).select("file_path", "term", "weight")


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply TF-IDF on the documents table, which has no boilerplate to strip."""
    texts = read_text_table(spark, data_dir, "documents")
    with cached(texts.select("doc_id", text.terms("text").alias("terms"))) as documents:
        model = tfidf.TfidfModel(tfidf.fit_vocabulary(documents))
        return tfidf.postings(
            tfidf.BookVectors(model, materialize(model.vectors(documents))), "doc_id"
        )


def vectorize_new_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize uploaded books using the library's saved model."""
    model = _build_model_store(spark, data_dir).load()
    uploads = inputs.uploaded_books(spark, data_dir).withColumn(
        "text", text.decode_utf8(F.col("content"))
    )
    vectors = tfidf.BookVectors(model, model.vectors(tfidf.tokenize_books(uploads)))
    return tfidf.postings(vectors, "file_name").drop("tfidf")


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top ten terms by TF-IDF weight."""
    return tfidf.extract_keywords(tfidf.vectorize(inputs.books(spark, data_dir)))


def term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each vocabulary term by release year."""
    return tfidf.term_trends(inputs.books(spark, data_dir))


def _derive_book_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return inputs.books(spark, data_dir).withColumns(columns).drop("text")


def _fit_book_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.fit_vocabulary(tfidf.tokenize_books(inputs.books(spark, data_dir)))


def _build_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    model_store = ModelStore(spark, inputs.new_output_path(spark))
    model_store.fit("library", inputs.books(spark, data_dir))
    return model_store
