"""Machine learning queries on the books. They have no reference SQL; tests measure model quality instead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomill.jobs import labels
from bibliomill.learning import clusters, latent, term_vectors, topics
from bibliomill.operators import tfidf
from bibliomill.plans import inputs
from bibliomill.sources.tables import read_table


def book_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the books into twelve clusters by similarity."""
    return clusters.cluster_books(inputs.books(spark, data_dir))


def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's distribution over twelve topics, with each topic's top terms."""
    topic_model = topics.fit_topics(inputs.books(spark, data_dir))
    distributions = topic_model.mixes.join(F.broadcast(topic_model.topics), "topic_id")
    return distributions.select("file_path", "topic_id", "share", "leading_terms")


def latent_book_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each book's TF-IDF vector onto the top twenty singular vectors (truncated SVD)."""
    vectors = tfidf.vectorize(inputs.books(spark, data_dir))
    books = vectors.rows.filter(tfidf.has_weight())
    projected = latent.project(
        books, "file_path", latent.compute_singular_vectors(books, len(vectors.model))
    )
    coordinates = projected.select(
        "file_path", F.posexplode("coordinates").alias("dimension", "coordinate")
    )
    return coordinates.withColumn("dimension", F.col("dimension") + 1)


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vocabulary term's five nearest neighbors by term embedding, for query expansion."""
    return term_vectors.find_nearest_terms(
        term_vectors.fit_term_vectors(inputs.books(spark, data_dir))
    )


def shelf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a shelf for every book, using reader-assigned shelves as training labels."""
    shelves = read_table(spark, data_dir, "book_shelves")
    return labels.predict_shelves(
        inputs.books(spark, data_dir), shelves, inputs.new_output_path(spark)
    ).predictions


def author_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an author for books whose header has none, choosing among authors with at least five books."""
    return labels.predict_authors(
        inputs.books(spark, data_dir), inputs.new_output_path(spark)
    ).predictions
