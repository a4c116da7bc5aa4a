"""Cluster near-duplicate embeddings using an exact cosine similarity join in epsilon grid order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from shotwise.functions.frames import create_local_df, union_all
from shotwise.llm.corpus import materialize
from shotwise.llm.grid_order import grid_order_join
from shotwise.operators.graphs import connected_components
from shotwise.operators.skew import join_lookup

_IS_FINITE_NONZERO = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)


def find_similar_vectors(
    df: DataFrame, threshold: float = 0.9, block_elements: int = 1 << 18
) -> DataFrame:
    """Cluster rows by ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Rows match if their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts direct matches,
    ``component_id`` is the smallest ``vec_id`` in the connected component, and ``kept`` flags that row. Identical
    vectors are joined once, weighted by their count. Each block holds about ``block_elements`` vector elements.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match. Neither do vectors of
    different dimensions. Null ids sort last. Duplicate rows match each other, and one of them is kept. Other columns
    are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    vector = when(expr(_IS_FINITE_NONZERO), col("embedding")).alias("vector")
    indexed_df = materialize(
        df.select("vec_id", vector, monotonically_increasing_id().alias("row"))
    )
    indexed_df = indexed_df.withColumn(
        "rank", struct(col("vec_id").isNull().alias("no_id"), "vec_id", "row")
    )
    valid_df = indexed_df.filter("vector IS NOT NULL")
    nodes_df = materialize(
        valid_df.groupBy("vector").agg(
            F.min("row").alias("node"),
            count("*").alias("weight"),
            F.min("rank").alias("best"),
        )
    )
    match_dfs = [
        grid_order_join(
            nodes_df.filter(size("vector") == dim).drop("best"),
            dim,
            threshold,
            max(block_elements // dim, 1),
        )
        for dim, _ in nodes_df.groupBy(size("vector"))
        .count()
        .filter("count > 1")
        .collect()
    ]
    edges_df = materialize(
        union_all(
            [
                create_local_df(
                    df.sparkSession, [], "node long, links long, root long"
                ),
                *match_dfs,
            ]
        )
    )
    components_df = connected_components(
        edges_df.selectExpr("node AS a", "root AS b").distinct(), []
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))

    # For a unique vector, `best` already identifies its row, so only duplicated vectors are needed as join keys.
    pruned_df = nodes_df.withColumn("vector", when(col("weight") > 1, col("vector")))
    clustered_df = pruned_df.join(degrees_df, "node", "left").join(
        components_df, "node", "left"
    )
    clustered_df = materialize(
        clustered_df.withColumn("component", coalesce("component", "node"))
    )
    representatives_df = (
        clustered_df.filter("links > 0")
        .groupBy("component")
        .agg(F.min("best").alias("leader"))
    )
    assignments_df = join_lookup(
        clustered_df, representatives_df, ["component"], "left"
    ).selectExpr(
        "vector",
        "best.vec_id",
        "best.row",
        "nvl(leader, best) AS leader",
        "nvl(links, 0) + weight - 1 AS n_links",
    )
    duplicates_df = join_lookup(
        valid_df,
        assignments_df.filter("vector IS NOT NULL").drop("vec_id", "row"),
        ["vector"],
    )
    invalid_df = indexed_df.filter("vector IS NULL").withColumns(
        {"leader": col("rank"), "n_links": lit(0).cast("long")}
    )
    return union_all(
        [assignments_df.filter("vector IS NULL"), duplicates_df, invalid_df]
    ).selectExpr(
        "vec_id", "n_links", "leader.vec_id AS component_id", "leader.row = row AS kept"
    )
