"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected (``node``, ``neighbour``) edge list with its ``component``.

    A component is identified by one of its nodes. Nodes with no edge to another node are omitted. Each iteration maps
    every node to the node with the lowest hash among itself and its neighbours, which shrinks the graph by a constant
    factor in expectation. Even a long chain therefore takes a logarithmic number of iterations. No iteration builds
    adjacency lists or increases the number of edges.
    """
    active_edges = edges.filter("node <> neighbour")
    active_edges = materialize(
        active_edges.unionByName(
            active_edges.selectExpr("neighbour AS node", "node AS neighbour")
        ).distinct()
    )
    leader_mappings = []
    while not active_edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(active_edges, seed=len(leader_mappings)))
        )
        active_edges = materialize(_contract_edges(active_edges, leader_mappings[-1]))

    if not leader_mappings:
        return active_edges.selectExpr("node", "neighbour AS component")
    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        labels = materialize(
            _relabel_nodes(leaders, "leader", labels, spread_by="node")
        )
    return labels.withColumnRenamed("leader", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_sql(column: str) -> str:
        return f"struct(xxhash64({seed}, {column}) AS draw, {column} AS node)"

    return edges.groupBy("node").agg(
        F.expr(
            f"least(min({rank_sql('neighbour')}), {rank_sql('node')}).node AS leader"
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = edges.withColumn("link", F.xxhash64("node", "neighbour"))
    for endpoint in ("node", "neighbour"):
        edges = _relabel_nodes(edges, endpoint, leaders, spread_by="link")
    return edges.filter("node <> neighbour").select("node", "neighbour").distinct()


def _relabel_nodes(
    df: DataFrame, column: str, leaders: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving nodes without a leader unchanged."""
    leader_lookup = leaders.selectExpr(f"node AS {column}", "leader AS _moved")
    joined = lookup_join(df, leader_lookup, [column], "left", spread_by=[spread_by])
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")
