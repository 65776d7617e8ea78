"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from spokewise.workspace import materialise, replace_checkpoint


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    ``edges`` holds undirected edges between nodes ``a`` and ``b``. It is read in every iteration,
    so it should be cheap to compute.

    In each iteration, every edge propagates the smaller of its two labels to both endpoints and
    their parents (current labels), then every node takes its parent's label (pointer jumping).
    This makes the iteration count logarithmic rather than linear in a component's diameter.
    """
    self_labels = nodes.select("node", col("node").alias("component"))
    neighbour_labels = edges.select(greatest("a", "b"), least("a", "b"))
    labels = materialise(_min_label_per_node(self_labels.union(neighbour_labels)))
    while True:
        crossing_edges = (
            edges.join(labels.toDF("a", "label_a"), "a")
            .join(labels.toDF("b", "label_b"), "b")
            .filter(col("label_a") != col("label_b"))
        )
        if crossing_edges.isEmpty():
            return labels
        candidate_labels = crossing_edges.select(
            explode(array("a", "b", "label_a", "label_b")), least("label_a", "label_b")
        )
        # Checkpoint so both join sides are plain scans, letting Spark split a skewed component.
        labels = replace_checkpoint(
            labels, _min_label_per_node(labels.union(candidate_labels))
        )
        labels = replace_checkpoint(labels, _compress_paths(labels))


def _min_label_per_node(candidate_labels: DataFrame) -> DataFrame:
    return candidate_labels.groupBy("node").agg(F.min("component").alias("component"))


def _compress_paths(labels: DataFrame) -> DataFrame:
    parents = labels.toDF("node", "parent")
    return parents.join(labels.toDF("parent", "component"), "parent").select(
        "node", "component"
    )
