"""Exact top-k search for batches of requests.

Requests are deduplicated before scoring and the results are joined back, so repeated queries are scored once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.functions import text
from bibliomill.functions.paths import file_name
from bibliomill.operators.joins import fan_out_join
from bibliomill.operators.matching import best_matches
from bibliomill.operators.ranking import top_per_group
from bibliomill.operators.similarity import TOP_BOOKS, similarity_order
from bibliomill.operators.tfidf import BookVectors, has_weight
from bibliomill.session import materialize

SEARCH_RESULTS = 10


def find_similar_books_batch(
    requests: DataFrame, vectors: BookVectors, k: int = TOP_BOOKS
) -> DataFrame:
    """Return the ``k`` books most similar to each request's ``target_name``, or one ``not_found`` row."""
    requests = requests.select("request_id", "target_name").distinct()
    books = vectors.rows.withColumns(
        {"name": F.col("file_path"), "family": file_name("file_path")}
    )
    requested_names = requests.select(F.col("target_name").alias("family")).distinct()
    target_paths = (
        books.groupBy("family")
        .agg(F.min("name").alias("name"))
        .join(requested_names, "family")
    )
    targets = materialize(books.join(target_paths, "name", "left_semi"))

    matches = (
        best_matches(targets, books, k)
        .drop("position")
        .unionByName(_zero_score_candidates(targets, books, k))
    )
    scores = matches.groupBy(
        file_name("query").alias("target_name"), F.col("item").alias("file_path")
    ).agg(F.max("similarity").alias("similarity"))
    found = top_per_group(scores, ["target_name"], similarity_order(), k).withColumn(
        "status", F.lit("ok")
    )
    not_found = requested_names.join(targets, "family", "left_anti").select(
        F.col("family").alias("target_name"),
        F.lit(0).alias("position"),
        F.lit("not_found").alias("status"),
    )
    # Wrap the join key in a struct to make the join null-safe.
    null_safe_key = {"target_name": F.struct("target_name")}
    results = materialize(
        found.unionByName(not_found, allowMissingColumns=True).withColumns(
            null_safe_key
        )
    )
    request_results = fan_out_join(
        requests.withColumns(null_safe_key), results, ["target_name"]
    )
    return request_results.select(
        "request_id", "position", "status", "file_path", "similarity"
    )


def _zero_score_candidates(targets: DataFrame, books: DataFrame, k: int) -> DataFrame:
    """Return zero-score candidates that pad each target's results to ``k`` books, in path order.

    With at most ``k`` paths per file name, the first ``2 * k`` paths suffice whichever name is excluded.
    """
    paths_per_name = top_per_group(
        books.select("name", "family"), ["family"], ["name"], k
    )
    first_paths = [
        row.name for row in paths_per_name.orderBy("name").limit(2 * k).collect()
    ]
    candidates = targets.withColumn(
        "item", F.explode(F.lit(first_paths).cast("array<string>"))
    )
    eligible = candidates.filter(file_name("item") != F.col("family"))
    return eligible.select(
        F.col("name").alias("query"), "item", F.lit(0.0).alias("similarity")
    )


def keyword_search(
    searches: DataFrame, vectors: BookVectors, k: int = SEARCH_RESULTS
) -> DataFrame:
    """Return the top ``k`` books for each ``(search_id, query_text)`` by similarity to the query vector."""
    tokenized = searches.select("search_id", text.terms("query_text").alias("terms"))
    search_vectors = materialize(
        vectors.model.vectors(tokenized)
        .filter(has_weight())
        .select("search_id", F.struct("term_ids", "weights").alias("query"))
    )
    query_id = F.monotonically_increasing_id().cast("string")
    queries = materialize(
        search_vectors.select("query").distinct().withColumn("name", query_id)
    )
    matches = best_matches(
        queries.select("name", "query.*"),
        vectors.rows.withColumn("name", F.col("file_path")),
        k,
    )
    results = materialize(
        matches.toDF("name", "position", "file_path", "similarity").join(
            queries, "name"
        )
    )
    return fan_out_join(search_vectors, results, ["query"]).select(
        "search_id", "position", "file_path", "similarity"
    )
