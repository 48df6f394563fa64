"""Page recommendations from a mixture model whose latent factors are distributions over pages.

The model has a fixed number of parameters per user and per page, and is trained on all views. Each
user gets the exact top unseen pages of their most likely factor (the ``taste`` column), which
avoids scoring every user against every page.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.joins import Lookup, lookup_join
from tarn.operators.ordering import top_k, with_row_number
from tarn.operators.relational import count_by
from tarn.workspace import checkpoint

N_LATENT_FACTORS = 32
# Training converges when the mean change in user memberships per iteration falls below this.
TOLERANCE = 0.05

_PAGES_PER_ROW = 1024


class Recommender:
    """Recommend ``k`` unseen pages per user from ``(user_id, url)`` views.

    Internally, the ``page`` ID is the page's rank by viewer count. This keeps URLs out of the
    shuffles and breaks ties in favour of the more popular page.
    """

    def __init__(self, views: DataFrame, k: int) -> None:
        seen = checkpoint(views.select("user_id", "url").distinct())
        viewers = count_by(seen, "url", name="viewers")
        by_url = Lookup(
            with_row_number(viewers, [], [F.desc("viewers"), "url"], "page"), ["url"]
        )
        self._k = k
        self._pages = Lookup(by_url.rows, ["page"], n_views=F.sum("viewers"))
        self._seen = checkpoint(by_url.join(seen).select("user_id", "page"))
        self._users = checkpoint(count_by(self._seen, "user_id", name="n_seen"))

    def most_popular(self) -> DataFrame:
        """Return up to ``k`` unseen pages per user, ranked by viewer count."""
        return self._best_unseen(
            self._ranks(self._users).withColumn("page", F.col("rank"))
        )

    def recommend(self) -> DataFrame:
        """Return each user's top unseen pages by viewer count within their most likely factor.

        Counts are smoothed with overall page popularity.
        """
        users, pages = self._learn()
        scores = F.posexplode(
            F.array(
                *map(
                    F.expr,
                    _expand_per_factor(f"c{{i}} + viewers / {2 * N_LATENT_FACTORS}"),
                )
            )
        )
        ranking = pages.select("page", scores.alias("taste", "score"))
        ranking = with_row_number(ranking, ["taste"], [F.desc("score"), "page"], "rank")
        memberships = F.array(*_expand_per_factor("m{i}"))
        top_factor = (
            (F.array_position(memberships, F.array_max(memberships)) - 1)
            .cast("int")
            .alias("taste")
        )
        candidates = self._ranks(users.select("user_id", "n_seen", top_factor))
        return self._best_unseen(
            lookup_join(candidates, ranking.drop("score"), ["taste", "rank"])
        )

    def _learn(self) -> tuple[DataFrame, DataFrame]:
        """Fit the model and return user memberships ``m<i>`` and page viewer counts ``c<i>``.

        Each iteration moves users toward the factors whose other members best predict their views.
        The step size decays, so training terminates even if assignments would oscillate.
        """
        initial_memberships = _expand_per_factor(
            f"double(pmod(xxhash64(user_id), {N_LATENT_FACTORS}) = {{i}}) AS m{{i}}"
        )
        users = self._users.selectExpr("*", *initial_memberships, "1D AS moved")
        for iteration in count():
            factor_sizes = F.array(
                *map(F.expr, _expand_per_factor("sum(n_seen * m{i})"))
            )
            user_lookup = Lookup(
                users, ["user_id"], moved=F.avg("moved"), sizes=factor_sizes
            )
            views = user_lookup.join(self._seen)
            counts = map(
                F.expr,
                ["count(*) AS viewers", *_expand_per_factor("sum(m{i}) AS c{i}")],
            )
            pages = Lookup(views.groupBy("page").agg(*counts), ["page"])
            if (user_lookup.metrics["moved"] or 0) < TOLERANCE:
                return user_lookup.rows, pages.rows
            users = self._reassign(
                pages.join(views), user_lookup.metrics["sizes"], 8 / (10 + iteration)
            )

    def _reassign(
        self, views: DataFrame, factor_sizes: list[float], step_size: float
    ) -> DataFrame:
        """Update each user's factor memberships by one step.

        The prior gives each factor an equal share of all views, so no page has zero probability.
        """
        log_likelihoods = _expand_per_factor(
            f"sum(ln(greatest(c{{i}} - m{{i}}, 0) + viewers / {N_LATENT_FACTORS})) AS fit{{i}}"
        )
        aggregates = map(
            F.expr, [*log_likelihoods, *_expand_per_factor("first(m{i}) AS m{i}")]
        )
        prior = self._pages.metrics["n_views"] / N_LATENT_FACTORS
        log_odds = ", ".join(
            _expand_per_factor("fit{i} - n_seen * ln(sizes[{i}] - n_seen * m{i})")
        )
        return (
            views.groupBy("user_id", "n_seen")
            .agg(*aggregates)
            .withColumn("sizes", F.lit([size + prior for size in factor_sizes]))
            .selectExpr("*", f"array({log_odds}) AS odds")
            .selectExpr(
                "*", "transform(odds, x -> exp(x - array_max(odds))) AS weights"
            )
            .selectExpr("*", "aggregate(weights, 0D, (x, y) -> x + y) AS total")
            .selectExpr(
                "*",
                *_expand_per_factor(
                    f"{step_size}D * (weights[{{i}}] / total - m{{i}}) AS d{{i}}"
                ),
            )
            .selectExpr(
                "user_id",
                "n_seen",
                *_expand_per_factor("m{i} + d{i} AS m{i}"),
                f"({' + '.join(_expand_per_factor('abs(d{i})'))}) / 2 AS moved",
            )
        )

    def _ranks(self, users: DataFrame) -> DataFrame:
        """Generate one row per user and candidate ``rank``.

        If a user has seen n pages, their top k unseen pages rank within the first n + k. The range
        is exploded in two stages with a shuffle in between, in case n is very large.
        """
        max_rank = F.least(F.col("n_seen") + self._k, F.lit(self._pages.n_rows))
        first_rank = F.col("first")
        rank_range = F.sequence(
            first_rank, F.least(first_rank + _PAGES_PER_ROW - 1, max_rank)
        )
        return (
            users.withColumn(
                "first",
                F.explode(F.sequence(F.lit(1), max_rank, F.lit(_PAGES_PER_ROW))),
            )
            .repartition("user_id", "first")
            .withColumn("rank", F.explode(rank_range))
        )

    def _best_unseen(self, candidates: DataFrame) -> DataFrame:
        unseen = candidates.join(self._seen, ["user_id", "page"], "left_anti")
        top_pages = top_k(
            unseen.select("user_id", "page", "rank"), ["user_id"], ["rank"], self._k
        )
        return self._pages.join(top_pages).select("user_id", "position", "url")


def _expand_per_factor(template: str) -> list[str]:
    """Render ``template`` as one SQL expression per latent factor ``i``."""
    return [template.format(i=i) for i in range(N_LATENT_FACTORS)]
