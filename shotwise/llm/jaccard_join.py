"""Near-duplicate detection using an exact, size-aware Jaccard similarity join on word shingles.

Similar sets share at least two prefix shingles, which reduces the problem to an overlap join (Deng, Tao
and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", SIGMOD 2018). Light sets, those with short
prefixes, enumerate the two-element subsets of their prefix and join with each other on those. Heavy sets would
generate too many subsets, so they scan the posting lists of their prefix shingles instead. The boundary between
the two is chosen to minimize the estimated cost.

In both cases candidates come from posting lists, which can be huge for near-duplicates. When only connected
components are needed, the full set of pairs is never generated. Each member is first compared with the list's
most representative member, its hub. After that, only members still in different components are compared, so no
edge that would change a component is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from shotwise.llm.corpus import select_keyed_texts, materialize
from shotwise.llm.shingle_sets import order_shingles_by_frequency, shingle_sets
from shotwise.operators.graphs import connected_components
from shotwise.operators.skew import join_lookup
from shotwise.session import TILE_ROWS

_SUBSET_SIZE = 2
# Each subset row is shuffled three times, which costs about as much as scanning this many posting list entries.
_SUBSET_COST = 100
# Sets with longer prefixes are always heavy, which bounds both the subsets per set and the cost histogram size.
_MAX_LIGHT_PREFIX_LENGTH = 256


def choose_prefix_boundary(ranked: DataFrame) -> int:
    """Return the prefix length cutoff that maximizes the savings of subset enumeration over posting list scans."""
    savings_expr = F.sum(
        expr(f"scan_cost - {_SUBSET_COST} * n_prefix * (n_prefix - 1) DIV 2")
    )
    savings_by_length = (
        ranked.filter(col("n_prefix") <= _MAX_LIGHT_PREFIX_LENGTH)
        .groupBy("n_prefix")
        .agg(savings_expr)
    )
    boundary = total_savings = max_savings = 0
    for length, savings in sorted(savings_by_length.collect()):
        total_savings += savings
        if total_savings > max_savings:
            boundary, max_savings = length, total_savings
    return boundary


def _build_inverted_index(ranked: DataFrame, boundary: int) -> DataFrame:
    """Return one row per set and posting ``list``. ``hits`` is the number of shared shingles a match there implies.

    Every set is indexed under its prefix shingles, but only heavy sets probe those lists (``seeks``). ``reach`` is
    an upper bound on the overlap with another set, given that the list's last shingle is one of the first two
    they share.
    """
    prefix_shingles = ranked.selectExpr(
        "node",
        "size",
        "shared",
        "n_prefix",
        "posexplode(slice(shared, 1, n_prefix)) AS (place, shingle)",
    ).withColumn("reach", expr("size(shared) - greatest(place - 1, 0)"))
    shingle_postings = prefix_shingles.selectExpr(
        "shingle AS list",
        "node",
        "size",
        "reach",
        f"n_prefix > {boundary} AS seeks",
        "1 AS hits",
    )
    subset_postings = (
        prefix_shingles.filter(col("n_prefix") <= boundary)
        .withColumn("earlier", expr("explode(slice(shared, 1, place))"))
        .selectExpr(
            "xxhash64(earlier, shingle) AS list",
            "node",
            "size",
            "reach",
            "true AS seeks",
            "2 AS hits",
        )
    )
    return shingle_postings.unionByName(subset_postings)


def _meets_jaccard_threshold(overlap: Column, percent: int) -> Column:
    """Check whether sets of ``size`` and ``other_size`` sharing ``overlap`` shingles meet the Jaccard threshold."""
    return 100 * overlap >= percent * (col("size") + col("other_size") - overlap)


def _add_other_prefix(df: DataFrame, *keys: str) -> DataFrame:
    return df.toDF(*(name if name in keys else f"other_{name}" for name in df.columns))


def _verify_candidates(
    candidates: DataFrame, ranked: DataFrame, percent: int
) -> DataFrame:
    """Return the (``node``, ``other_node``) pairs whose full sets meet the threshold, with sizes and ``n_common``."""
    sets = ranked.select("node", "size", "shared")
    pairs = (
        materialize(candidates)
        .join(sets, "node")
        .join(_add_other_prefix(sets), "other_node")
    )
    overlap = size(array_intersect("shared", "other_shared")).cast("long")
    return pairs.withColumn("n_common", overlap).filter(
        _meets_jaccard_threshold(col("n_common"), percent)
    )


def _verified(candidates: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the threshold as edges from ``a`` to ``b``."""
    return materialize(
        _verify_candidates(candidates, ranked, percent).selectExpr(
            "node AS a", "other_node AS b"
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _cross_component_candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that share a posting list but differ in ``component``.

    Members outside a list's largest component are paired with all members of the list, in tiles of bounded size.
    """
    component_counts = postings.groupBy("list", "component").agg(count("*").alias("n"))
    tile_rows = TILE_ROWS.of(postings)
    list_stats = component_counts.groupBy("list").agg(
        F.max(struct("n", "component"))["component"].alias("largest"),
        ceil((F.sum("n") - F.max("n")) / tile_rows).alias("n_rows"),
        ceil(F.sum("n") / tile_rows).alias("n_columns"),
    )
    members = materialize(
        postings.join(materialize(list_stats.filter("n_rows > 0")), "list")
    )

    def assign_tiles(df: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
        tile_expr = f"pmod(xxhash64(node), n_{hash_axis}s) AS {hash_axis}"
        return df.selectExpr(
            "*",
            tile_expr,
            f"explode(sequence(0, n_{explode_axis}s - 1)) AS {explode_axis}",
        )

    minority_members = assign_tiles(
        members.filter("component != largest"), "row", "column"
    )
    all_members = _add_other_prefix(
        assign_tiles(members, "column", "row"), "list", "row", "column"
    )
    pairs = (
        minority_members.join(all_members, ["list", "row", "column"])
        .filter(
            "(other_component = largest OR component < other_component) AND (seeks OR other_seeks)"
        )
        .filter(
            _meets_jaccard_threshold(
                least("reach", "other_reach").cast("long"), percent
            )
        )
    )
    grouped_pairs = pairs.groupBy(
        least("node", "other_node").alias("a"),
        greatest("node", "other_node").alias("b"),
    )
    candidates = grouped_pairs.agg(F.sum("hits").alias("hits")).filter(
        col("hits") >= _SUBSET_SIZE
    )
    return candidates.selectExpr("a AS node", "b AS other_node")


def _find_similar_components(
    ranked: DataFrame, percent: int, boundary: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one match."""
    postings = _build_inverted_index(ranked, boundary)
    hub_rank = struct(expr("-reach / size"), "node", "size", "reach")
    list_stats = postings.groupBy("list").agg(
        F.min(when(col("seeks"), hub_rank)).alias("hub"), count("*").alias("n")
    )
    hubs = list_stats.filter("n > 1 AND hub IS NOT NULL").select(
        "list", "n", "hub.node", "hub.size", "hub.reach"
    )
    hub_pairs = materialize(
        postings.join(_add_other_prefix(materialize(hubs), "list", "n"), "list").filter(
            "node != other_node"
        )
    )

    hub_candidates = hub_pairs.filter(
        _meets_jaccard_threshold(least("reach", "other_reach").cast("long"), percent)
    )
    hub_edges = _verified(
        hub_candidates.select("node", "other_node").distinct(), ranked, percent
    )
    components = materialize(connected_components(hub_edges, []))

    remaining_postings = materialize(
        _with_component(hub_pairs.filter("n > 2").select(*postings.columns), components)
    )
    cross_edges = _verified(
        _cross_component_candidates(remaining_postings, percent), ranked, percent
    )
    return (
        components
        if cross_edges.isEmpty()
        else materialize(connected_components(cross_edges.union(components), []))
    )


def _distinct_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return all input rows with their shingle set's ``digest``, and one row per distinct non-empty set."""
    if not 50 < percent <= 100:
        raise ValueError(
            "percent must be above 50, so that different linked sets share two shingles"
        )
    doc_rows = shingle_sets(select_keyed_texts(docs), width, percent)
    doc_rows = doc_rows.withColumn(
        "rank", struct(col("doc_id").isNull().alias("no_id"), "doc_id", "node")
    )
    sets = (
        doc_rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("rank").alias("rank"),
            count("*").alias("n_rows"),
            first("size").alias("size"),
            first("shingles").alias("shingles"),
        )
    )
    return doc_rows.drop("shingles"), materialize(sets)


def find_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, boundary: int | None = None
) -> DataFrame:
    """Group near-duplicate documents into connected components and flag one row per component to keep.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` for each
    input row.

    Each document is represented by its distinct ``width``-word shingles, with ASCII letters lowercased; a shorter
    text is a single shingle. Documents match if their Jaccard similarity is at least ``percent``, which must be
    above 50. ``component_id`` is the smallest id in the component, and that row is flagged as ``kept``.
    ``boundary`` overrides the maximum prefix length of a light set, which affects performance but not the result.

    Null or blank text has no shingles and matches nothing. Null ids rank last. Duplicate rows match each other,
    and one of them is kept. Extra columns are ignored, and empty input returns an empty result.
    """
    doc_rows, sets = _distinct_sets(docs, width, percent)
    ranked = order_shingles_by_frequency(sets, percent, _SUBSET_SIZE)
    components = _find_similar_components(
        ranked,
        percent,
        choose_prefix_boundary(ranked) if boundary is None else boundary,
    )

    labeled_sets = materialize(
        _with_component(sets.select("digest", "node", "rank", "n_rows"), components)
    )
    component_stats = labeled_sets.groupBy("component").agg(
        F.min("rank").alias("leader"), F.sum("n_rows").alias("members")
    )
    digest_lookup = join_lookup(
        labeled_sets.select("digest", "component"), component_stats, ["component"]
    ).drop("component")
    empty_docs = doc_rows.filter("digest IS NULL").withColumns(
        {"leader": col("rank"), "members": lit(1).cast("long")}
    )
    return (
        join_lookup(doc_rows.filter("digest IS NOT NULL"), digest_lookup, ["digest"])
        .unionByName(empty_docs)
        .selectExpr(
            "doc_id",
            "text_hash",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "members AS component_size",
            "leader.node = node AS kept",
        )
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75, boundary: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return all ``find_near_duplicates`` matches as pairs of equivalence classes, along with the class members.

    Documents with identical shingle sets form one class. The pairs have ``class_id``, ``other_class_id``,
    ``n_common`` and ``n_union``, with the smaller id first. The members have each input row's ``doc_id`` and
    ``text_hash``, the smallest id in its class (``class_id``), and the number of rows it matches directly
    (``n_links``). Exact duplicates add no pairs, but distinct, mutually similar sets add one pair per match.

    Edge cases are handled as in ``find_near_duplicates``. A text with no words forms its own class.
    """
    doc_rows, sets = _distinct_sets(docs, width, percent)
    ranked = order_shingles_by_frequency(sets, percent, _SUBSET_SIZE)
    postings = _build_inverted_index(
        ranked, choose_prefix_boundary(ranked) if boundary is None else boundary
    )
    candidates = _cross_component_candidates(
        postings.withColumn("component", col("node")), percent
    )
    classes = sets.select("node", "rank", "n_rows")
    matches = _verify_candidates(candidates, ranked, percent).drop(
        "shared", "other_shared"
    )
    edges = materialize(
        matches.join(classes, "node").join(_add_other_prefix(classes), "other_node")
    )
    pairs = edges.selectExpr(
        "least(rank, other_rank).doc_id AS class_id",
        "greatest(rank, other_rank).doc_id AS other_class_id",
        "n_common",
        "size + other_size - n_common AS n_union",
    )

    endpoints = edges.selectExpr(
        "stack(2, node, other_n_rows, other_node, n_rows) AS (node, partners)"
    )
    match_counts = endpoints.groupBy("node").agg(F.sum("partners").alias("partners"))
    digest_lookup = sets.join(match_counts, "node", "left").selectExpr(
        "digest", "rank.doc_id AS class_id", "nvl(partners, 0) + n_rows - 1 AS n_links"
    )
    empty_docs = doc_rows.filter("digest IS NULL").withColumns(
        {"class_id": col("doc_id"), "n_links": lit(0).cast("long")}
    )
    members = join_lookup(
        doc_rows.filter("digest IS NOT NULL"), digest_lookup, ["digest"]
    ).unionByName(empty_docs)
    return pairs, members.select("doc_id", "text_hash", "class_id", "n_links")
