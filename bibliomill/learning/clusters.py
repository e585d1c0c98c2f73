"""K-means clustering of books by their TF-IDF vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.functions.vectors import entries
from bibliomill.operators.tfidf import features_to_arrays, fitted
from bibliomill.session import materialize, run_concurrently, create_small_dataframe

NUM_CLUSTERS = 12


def cluster_books(
    books: DataFrame,
    k: int = NUM_CLUSTERS,
    attempts: int = 3,
    max_iterations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Run k-means and return ``(file_path, cluster_id, distance)`` for each book with a positive TF-IDF weight.

    ``distance`` is the squared distance to the mean of the books in the same cluster.

    On sparse text, Spark's default initialization leaves most clusters with one or two books. Random
    initialization works far better, and the lowest-cost model of ``attempts`` runs is kept. Identical
    vectors are deduplicated into one weighted training row, so they can't seed multiple centroids.
    """
    require_positive(attempts=attempts)
    spark = books.sparkSession
    with fitted(books) as (model, documents):
        features = materialize(model.features(documents)).filter(
            F.array_max(F.unwrap_udt("features")["values"]) > 0
        )
    distinct_features = materialize(features.groupBy("features").count())
    if distinct_features.isEmpty():
        return create_small_dataframe(
            spark, [], "file_path string, cluster_id int, distance double"
        )

    options = {
        "initMode": "random",
        "solver": "row",
        "weightCol": "count",
        "maxIter": max_iterations,
        "tol": 0.005,
    }
    estimators = [
        KMeans(k=k, seed=seed + attempt, **options) for attempt in range(attempts)
    ]
    best_model = min(
        run_concurrently(
            spark, lambda estimator: estimator.fit(distinct_features), estimators
        ),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    assignments = features_to_arrays(best_model.transform(features)).withColumnRenamed(
        "prediction", "cluster_id"
    )
    return _compute_centroid_distances(materialize(assignments.drop("counts")))


def _compute_centroid_distances(assignments: DataFrame) -> DataFrame:
    postings = assignments.select("file_path", "cluster_id", entries())
    mean, weight = F.col("mean"), F.col("weight")
    # Safe to broadcast: at most one row per cluster and vocabulary term, regardless of the number of books.
    centroids = (
        postings.groupBy("cluster_id", "term_id")
        .agg(F.sum("weight").alias("total"))
        .join(F.broadcast(assignments.groupBy("cluster_id").count()), "cluster_id")
        .select(
            "cluster_id", "term_id", (F.col("total") / F.col("count")).alias("mean")
        )
        .withColumn(
            "mean_square", F.sum(mean * mean).over(Window.partitionBy("cluster_id"))
        )
    )
    distance = F.greatest(
        F.sum(weight * (weight - 2 * mean)) + F.max("mean_square"), F.lit(0.0)
    )
    return (
        postings.join(F.broadcast(centroids), ["cluster_id", "term_id"])
        .groupBy("file_path", "cluster_id")
        .agg(distance.alias("distance"))
    )
