"""DuckDB reference SQL for the influence queries. It enumerates every edge, so it only suits small networks."""

from bibliomill.plans.inputs_sql import CATALOG, vectors


def activity_sql(catalog: str) -> str:
    """Build a query for the distinct ``(author, year)`` pairs in the ``catalog`` query."""
    return f"SELECT DISTINCT author, release_year AS year FROM ({catalog}) WHERE author <> '' AND year IS NOT NULL"


def edges(pairs: str, window: int = 5) -> str:
    """Build a query for the influence edges between the ``(author, year)`` rows of the ``pairs`` query."""
    return f"""
    SELECT a.author AS influencer, b.author AS follower, a.year AS year_a, b.year AS year_b
    FROM ({pairs}) AS a JOIN ({pairs}) AS b ON a.author <> b.author AND b.year::BIGINT - a.year BETWEEN 1 AND {window}
    """


def degrees_sql(pairs: str) -> str:
    """Build a query for each author's degrees from the ``(author, year)`` rows of the ``pairs`` query."""
    return f"""
    SELECT author, count(DISTINCT nullif(follower, author)) AS out_degree,
        count(DISTINCT nullif(influencer, author)) AS in_degree
    FROM (SELECT *, unnest([influencer, follower]) AS author FROM ({edges(pairs)})) GROUP BY author
    """


def _rankings_sql(edges_sql: str, partition_cols: str = "") -> str:
    return f"""
    SELECT {partition_cols} ranking,
        row_number() OVER (PARTITION BY {partition_cols} ranking ORDER BY degree DESC, author)::INTEGER AS position,
        author, degree
    FROM (
        SELECT {partition_cols} 'influential' AS ranking, influencer AS author, count(DISTINCT follower) AS degree
        FROM ({edges_sql}) GROUP BY ALL
        UNION ALL SELECT {partition_cols} 'influenced', follower, count(DISTINCT influencer) FROM ({edges_sql}) GROUP BY ALL
    ) QUALIFY position <= 5
    """


_WORK_YEARS = activity_sql("SELECT author, work_year AS release_year FROM author_works")
_WORK_EDGES = f"SELECT DISTINCT influencer, follower FROM ({edges(_WORK_YEARS)})"

AUTHOR_YEARS = activity_sql(CATALOG)
AUTHOR_YEAR_COUNT = f"SELECT count(*) AS author_year_count FROM ({AUTHOR_YEARS})"
INFLUENCE_EDGES = edges(AUTHOR_YEARS)
AUTHOR_DEGREES = degrees_sql(AUTHOR_YEARS)
OUT_DEGREE = f"SELECT influencer, count(DISTINCT follower) AS out_degree_count FROM ({INFLUENCE_EDGES}) GROUP BY ALL"
IN_DEGREE = f"SELECT follower, count(DISTINCT influencer) AS in_degree_count FROM ({INFLUENCE_EDGES}) GROUP BY ALL"

TOP_INFLUENCERS = f"""
SELECT row_number() OVER (ORDER BY out_degree_count DESC, influencer)::INTEGER AS position, *
FROM ({OUT_DEGREE}) QUALIFY position <= 5
"""

TOP_INFLUENCED = f"""
SELECT row_number() OVER (ORDER BY in_degree_count DESC, follower)::INTEGER AS position, *
FROM ({IN_DEGREE}) QUALIFY position <= 5
"""

AUTHOR_INFLUENCE_JOB = f"SELECT *, ({AUTHOR_YEAR_COUNT}) AS author_year_count FROM ({_rankings_sql(INFLUENCE_EDGES)})"

_LANGUAGE_EDGES = """
SELECT language, a.author AS influencer, b.author AS follower FROM triples AS a JOIN triples AS b USING (language)
WHERE a.author <> b.author AND b.release_year - a.release_year BETWEEN 1 AND 5
"""

INFLUENCE_BY_LANGUAGE = f"""
WITH triples AS (SELECT DISTINCT language, author, release_year FROM ({CATALOG}) WHERE language <> '' AND author <> '')
{_rankings_sql(_LANGUAGE_EDGES, "language,")}
"""

TEXT_WEIGHTED_INFLUENCE = f"""
WITH styles AS (
    SELECT author, term, sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY author)) AS weight
    FROM ({vectors()}) JOIN ({CATALOG}) USING (file_path) WHERE weight > 0 GROUP BY author, term
), scores AS MATERIALIZED (
    SELECT a.author AS influencer, b.author AS follower, sum(a.weight * b.weight) AS similarity
    FROM styles AS a JOIN styles AS b USING (term) GROUP BY ALL
)
SELECT follower,
    row_number() OVER (PARTITION BY follower ORDER BY round(similarity, 6) DESC, influencer)::INTEGER AS position,
    influencer, similarity
FROM scores SEMI JOIN ({INFLUENCE_EDGES}) USING (influencer, follower) QUALIFY position <= 3
"""

INFLUENCE_WINDOW_SWEEP = " UNION ALL ".join(f"""
    SELECT {window} AS window_years, count(*) AS edges, count(DISTINCT (influencer, follower)) AS linked_pairs,
        count(DISTINCT influencer) AS influencers, count(DISTINCT follower) AS followers
    FROM ({edges(_WORK_YEARS, window)})
    """ for window in (1, 2, 3, 5, 10))

MUTUAL_INFLUENCE = f"""
WITH links AS ({_WORK_EDGES})
SELECT author, count(*) FILTER (leads AND follows) AS mutual, count(*) FILTER (follows IS NULL) AS only_followers,
    count(*) FILTER (leads IS NULL) AS only_influencers
FROM (SELECT influencer AS author, follower AS other, true AS leads FROM links)
FULL JOIN (SELECT follower AS author, influencer AS other, true AS follows FROM links) USING (author, other)
GROUP BY author
"""

_REACHABILITY_CTE = """
reach(author, other) AS (
    SELECT author, author FROM years UNION SELECT author, follower FROM reach JOIN links ON influencer = other
)
"""

INFLUENCE_COMPONENTS = f"""
WITH RECURSIVE years AS ({_WORK_YEARS}), directed AS ({_WORK_EDGES}),
links AS MATERIALIZED (SELECT * FROM directed UNION SELECT follower, influencer FROM directed), {_REACHABILITY_CTE}
SELECT reach.author, min(other) AS component, count(DISTINCT other) AS component_size,
    min(year) AS first_year, max(year) AS last_year
FROM reach JOIN years ON years.author = other GROUP BY reach.author
"""

INFLUENCE_CIRCLES = f"""
WITH RECURSIVE years AS ({_WORK_YEARS}), links AS MATERIALIZED ({_WORK_EDGES}), {_REACHABILITY_CTE}
SELECT author, min(other) AS circle, count(*) AS circle_size
FROM (SELECT author, other FROM reach INTERSECT SELECT other, author FROM reach) GROUP BY author
"""

INFLUENCE_HOPS = f"""
WITH RECURSIVE years AS ({_WORK_YEARS}), links AS MATERIALIZED ({_WORK_EDGES}),
walks(author, hops) AS (
    (SELECT author, 0 FROM years GROUP BY author ORDER BY count(*) DESC, author LIMIT 1)
    UNION SELECT follower, hops + 1 FROM walks JOIN links ON influencer = author
    WHERE hops < (SELECT count(DISTINCT year) FROM years)
)
SELECT author, min(hops) AS hops FROM years LEFT JOIN walks USING (author) GROUP BY author
"""
