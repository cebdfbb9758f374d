"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node merges into its leader: the node with the lowest hash among itself and its neighbours.
The graph shrinks by a constant factor on average, so even a long chain takes a logarithmic number of passes.
The first pass ranks by node id instead, which immediately collapses any star centred on its lowest id.
Every join reads a materialized table, not an aggregate, so adaptive query execution can split the skewed
partitions of high-degree nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list, labelling each component with an arbitrary member.

    Nodes that have only self-loops are excluded. Contraction repeats until no edges remain,
    and every pass is materialized to shared storage.
    """
    edges = materialize(_deduplicate_edges(edges))
    leaders_by_pass: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, pass_no=len(leaders_by_pass)))
        edges = materialize(_contract_edges(edges, leaders))
        leaders_by_pass.append(leaders)

    labels = (leaders_by_pass.pop() if leaders_by_pass else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leaders_by_pass):
        joined = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = materialize(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the undirected edges."""
    non_loops = edges.toDF("node", "other").filter(F.col("node") != F.col("other"))
    return non_loops.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ).distinct()


def _elect_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    """Return each node's leader: the lowest-ranked of itself and its neighbours in this pass."""

    def rank(column_name: str) -> Column:
        return (
            F.xxhash64(F.lit(pass_no), column_name) if pass_no else F.col(column_name)
        )

    min_endpoint = F.when(rank("node") <= rank("other"), F.col("node")).otherwise(
        F.col("other")
    )
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace every node with its leader and return the remaining edges."""
    for endpoint in edges.columns:
        edges = edges.join(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
    return _deduplicate_edges(edges.select("node_leader", "other_leader"))
