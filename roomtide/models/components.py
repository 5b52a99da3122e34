"""Connected components by graph contraction.

Each pass merges every node into the lowest-ranked node in its neighbourhood. The first pass ranks
nodes by id, which immediately resolves cliques and stars centred on their lowest id. Later passes
rank them by a reseeded hash, which shrinks any graph, including long chains, by a constant factor
on average (Boegeholz et al., "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.balanced import lookup_join, salt
from roomtide.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node of the edges (``id``, ``other``) with its component's lowest id and size."""
    labelled = compute_component_labels(edges)
    components = labelled.groupBy("label").agg(
        F.min("id").alias("lowest_id"), F.count("*").alias("size")
    )
    members = lookup_join(labelled, materialize(components), ["label"], salt("id"))
    return members.select("id", "lowest_id", "size")


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Map each node ``id`` to a ``label``, an arbitrary representative shared by its component."""
    edges = materialize(edges.select("id", "other"))
    contractions = []
    while not contractions or not edges.isEmpty():
        contractions.append(
            materialize(_compute_contraction_labels(edges, seed=len(contractions)))
        )
        edges = materialize(relabel_edges(edges, contractions[-1]))
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize(apply_labels(contraction, "label", labels, spread="id"))
    return labels


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    relabelled = apply_labels(
        apply_labels(edges, "id", labels, "other"), "other", labels, "id"
    )
    canonical = relabelled.select(
        F.greatest("id", "other"), F.least("id", "other")
    ).toDF("id", "other")
    return canonical.filter(F.col("id") != F.col("other")).distinct()


def apply_labels(
    df: DataFrame, node_col: str, labels: DataFrame, spread: str
) -> DataFrame:
    """Replace each ``node_col`` value with its label, if any, salting the join on ``spread``."""
    joined = lookup_join(
        df, labels.toDF(node_col, "_label"), [node_col], salt(spread), "left"
    )
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str):
        return F.xxhash64(node_col, F.lit(seed)) if seed else F.col(node_col)

    min_endpoint = F.when(rank("id") < rank("other"), F.col("id")).otherwise(
        F.col("other")
    )
    return (
        edges.select(
            min_endpoint.alias("label"), F.explode(F.array("id", "other")).alias("id")
        )
        .groupBy("id")
        .agg(F.min_by("label", rank("label")).alias("label"))
    )
