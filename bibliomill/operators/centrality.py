"""PageRank and HITS (hub and authority) scores for the influence network, linear in the number of authors.

Parallel edges count separately, so a sum over an author's edges decomposes by year: aggregate the
values per year, sum the totals of the linked years, and subtract the author's self-loops.
Authors with the same active years always have equal scores and share one *cohort* row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.functions.vectors import divide_or_zero
from bibliomill.operators.influence import WINDOW_YEARS, active_years, count_self_loops
from bibliomill.operators.joins import BROADCAST_ROWS, lookup_join
from bibliomill.session import materialize

ITERATIONS = 20
DAMPING = 0.85

# Sentinel key for the total over all authors. Years are 32-bit, so it cannot collide with one.
_EVERYBODY = 1 << 40


class _CohortGraph:
    """An influence network grouped into cohorts, with aggregations over their edges.

    The yearly totals are partial aggregates joined back within the plan, never collected to the driver.
    """

    def __init__(self, activity: DataFrame, window: int):
        require_positive(window=window)
        self._window = window
        self._authors = materialize(active_years(activity))
        self.cohorts = materialize(
            self._authors.groupBy("years").agg(
                F.count("*").cast("double").alias("authors"),
                count_self_loops(F.col("years"), window).alias("own_pairs"),
            )
        )
        num_years = self.cohorts.select(F.explode("years")).distinct().count()
        self._strategy = "broadcast" if num_years * window < BROADCAST_ROWS else "merge"

    def set(self, name: str, value: Column) -> None:
        """Add or replace a cohort column."""
        self.cohorts = self.cohorts.withColumn(name, value)

    def sum_followers(self, name: str, value: Column, total_expr: Column) -> None:
        """Set ``name`` to the sum of ``value`` at the destination of each outgoing edge.

        The same pass sets ``total`` to the sum of ``total_expr`` over all authors.
        """
        self._sum_linked(name, value, total_expr, f"year - {self._window}, year - 1")

    def sum_influencers(self, name: str, value: Column, total_expr: Column) -> None:
        """Like :meth:`sum_followers`, but over incoming edges."""
        self._sum_linked(name, value, total_expr, f"year + 1, year + {self._window}")

    def by_author(self, *columns: Column | str) -> DataFrame:
        """Join the given cohort columns back to individual authors."""
        return lookup_join(
            self._authors, self.cohorts.select("years", *columns), ["years"]
        ).drop("years")

    def _sum_linked(
        self, name: str, value: Column, total_expr: Column, target_year_range: str
    ) -> None:
        group_cols = [
            column for column in self.cohorts.columns if column not in (name, "total")
        ]
        by_year = self.cohorts.select(
            *group_cols, value.alias("value"), total_expr.alias("beside")
        ).selectExpr("*", f"explode(array_append(years, {_EVERYBODY})) AS year")
        is_year = f"year <> {_EVERYBODY}"
        contributions = by_year.selectExpr(
            f"explode(if({is_year}, sequence({target_year_range}), array(year))) AS year",
            f"authors * if({is_year}, value, beside) AS amount",
        )
        totals = contributions.groupBy("year").agg(F.sum("amount").alias("amount"))
        self.cohorts = materialize(
            by_year.join(totals.hint(self._strategy), "year")
            .groupBy(*group_cols)
            .agg(
                F.expr(
                    f"greatest(sum(if({is_year}, amount, 0)) - own_pairs * max(value), 0) AS {name}"
                ),
                F.expr(f"sum(if({is_year}, 0, amount)) AS total"),
            )
        )


def pagerank(
    activity: DataFrame,
    window: int = WINDOW_YEARS,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute PageRank as ``(author, score)``, propagating rank from followers to their influencers.

    Dangling nodes (authors without influencers) distribute their score over all authors. Scores sum to 1.
    """
    graph = _CohortGraph(activity, window)
    score, incoming, num_authors, total = map(
        F.col, ("score", "incoming", "population", "total")
    )
    graph.sum_influencers("incoming", F.lit(1.0), F.lit(1.0))
    graph.set("population", total)
    graph.set("score", 1 / num_authors)
    score_per_edge = divide_or_zero(score, incoming)
    dangling_score = F.when(incoming == 0, score).otherwise(0.0)
    for _ in range(iterations):
        graph.sum_followers("score", score_per_edge, dangling_score)
        graph.set(
            "score", (1 - damping + damping * total) / num_authors + damping * score
        )
    return graph.by_author("score")


def hubs_and_authorities(
    activity: DataFrame, window: int = WINDOW_YEARS, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute HITS scores as ``(author, hub, authority)`` for authors with an edge; each score column sums to 1.

    A good hub is followed by good authorities, and a good authority follows good hubs.
    """
    require_positive(iterations=iterations)
    graph = _CohortGraph(activity, window)
    one = F.lit(1.0)
    graph.sum_influencers("incoming", one, one)
    graph.sum_followers("outgoing", one, one)
    graph.set("hub", one)
    hub, authority, incoming, outgoing = map(
        F.col, ("hub", "authority", "incoming", "outgoing")
    )

    def normalize(score: Column, edge_count: Column) -> Column:
        return F.when(edge_count > 0, divide_or_zero(score, F.col("total"))).otherwise(
            0.0
        )

    # The new scores sum to the degree-weighted sum of the old ones, so normalization needs no extra pass.
    for _ in range(iterations):
        graph.sum_influencers("authority", hub, hub * outgoing)
        graph.set("authority", normalize(authority, incoming))
        graph.sum_followers("hub", authority, authority * incoming)
        graph.set("hub", normalize(hub, outgoing))
    scores = graph.by_author(
        hub, authority, (incoming + outgoing > 0).alias("has_edge")
    )
    return scores.filter("has_edge").drop("has_edge")
