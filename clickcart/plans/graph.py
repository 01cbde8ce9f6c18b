"""Page centrality: PageRank over the graph of page-to-page moves within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.plans.behaviour import page_moves
from clickcart.sources.tables import ShopTables


def page_graph_rank(
    t: ShopTables,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 200,
    steps_per_check: int = 5,
) -> DataFrame:
    """PageRank of every url in the move graph, weighted by move counts (reloads included).

    Rank mass of pages without outgoing moves is spread evenly over all pages, so ranks sum to
    1. Each iteration is a join of the edge list with the ranks and an aggregate per target;
    its ranks are checkpointed to the session's checkpoint folder. Every ``steps_per_check``
    iterations the largest relative change is checked against ``tolerance``; ranks that have not
    settled after ``max_iterations`` are an error.
    """
    moves = page_moves(t).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).cast("double").alias("w")).checkpoint()
    urls = moves.select(F.col("from_url").alias("url")).union(moves.select("to_url")).distinct()
    # Urls can be thousands of characters long, so the iterations run on numbers.
    pages = urls.withColumn("page", F.monotonically_increasing_id()).checkpoint()
    edges = moves.join(pages.select(F.col("url").alias("from_url"), F.col("page").alias("src")), "from_url").join(
        pages.select(F.col("url").alias("to_url"), F.col("page").alias("dst")), "to_url"
    )
    edges = edges.select("src", "dst", "w").checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")).checkpoint()
    nodes = pages.select("page")
    n = nodes.count()
    if n == 0:
        return urls.select(F.col("url").alias("pageview_url"), F.lit(0.0).alias("page_rank"))
    sources = links.select(F.col("src").alias("page")).distinct()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for done in range(0, max_iterations, steps_per_check):
        previous = ranks
        for _ in range(steps_per_check):
            dangling = ranks.join(sources, "page", "left_anti").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
            spread = links.join(ranks.withColumnRenamed("page", "src"), "src").groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("p")).alias("_in")
            )
            # Each step uses the ranks twice: without a cut, the plan would double every time.
            ranks = nodes.join(spread.withColumnRenamed("dst", "page"), "page", "left").select(
                "page",
                (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / n)).alias("rank"),
            ).checkpoint()
        change = (
            ranks.join(previous.withColumnRenamed("rank", "_old"), "page")
            .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old")))
            .first()[0]
        )
        if change is not None and change < tolerance / 2:
            return ranks.join(pages, "page").select(F.col("url").alias("pageview_url"), F.col("rank").alias("page_rank"))
    raise RuntimeError(f"page ranks still change by {change} after {max_iterations} iterations")
