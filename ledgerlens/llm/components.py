"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


def connected_components(links: DataFrame, node: str = "node", component: str = "component") -> DataFrame:
    """The component of every node that has a link, named by its smallest node.

    ``links`` has two columns of comparable ids; direction, repeats, self-links
    and links with a null end do not matter. Large-star and small-star steps
    alternate until every node points at the smallest of its component: links
    never grow in number, minima are combined before they are shuffled, and
    each round is written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    stars = _tidy(links.select(F.col(a).alias("a"), F.col(b).alias("b"))).checkpoint()
    before = _fingerprint(stars)
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _fingerprint(stars)
        if after == before:
            return stars.select(F.col("a").alias(node), F.col("b").alias(component)).unionByName(
                stars.select(F.col("b").alias(node), F.col("b").alias(component)).distinct()
            )
        before = after


def _tidy(links: DataFrame) -> DataFrame:
    """Distinct links whose first end is the larger."""
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return links.where("a <> b").select(larger, smaller).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.where("b > a").join(least, "a")
    return _tidy(moved.select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _tidy(moved.unionByName(least.withColumnRenamed("least", "b")))


def _fingerprint(links: DataFrame) -> tuple:
    """A count and an order-free checksum that tell whether a round changed anything."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
