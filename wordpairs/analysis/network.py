"""Graph algorithms on each decade's word graph, whose edges are pairs. All decades are processed together."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from wordpairs.operators.counting import explode_by_word
from wordpairs.operators.joins import DECADE_SCOPE, DECADE_PAIR_KEY, join_aggregate
from wordpairs.sources.scratch import cache_partitioned, materialize

_STEPS_PER_CHECKPOINT = 5
# A decade's sink represents all its dangling nodes (words with no outgoing edge). Its id is below all word and hub ids.
_SINK_ID_SQL = f"-{1 << 40}L - decade"


def _join_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join both words of each pair to the materialized `nodes`, adding the structs `source` and `target`."""
    sources = nodes.selectExpr(
        "decade", "word AS w1", "struct(* EXCEPT (decade, word)) AS source"
    )
    targets = nodes.selectExpr(
        "decade", "word AS w2", "struct(* EXCEPT (decade, word)) AS target"
    )
    return pairs.join(sources, ["decade", "w1"]).join(targets, ["decade", "w2"])


def _contract_within_blocks(blocked_edges: DataFrame) -> DataFrame:
    """Map each `node` to a new id, `merged`: the hash of the smallest node reachable within any one of its blocks."""

    # Nested so that Spark serializes it by value and executors do not need this package installed.
    def find_local_components(block: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [block["a"].to_numpy(), block["b"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        low, high = np.sort(endpoints.reshape(2, -1), axis=0)
        while (low != high).any():
            np.minimum.at(roots, high, low)
            while (roots[roots] != roots).any():
                roots = roots[roots]
            low, high = np.sort([roots[low], roots[high]], axis=0)
        return pa.table({"node": nodes, "smallest": nodes[roots]})

    local_roots = blocked_edges.groupBy("decade", "block").applyInArrow(
        find_local_components, "node bigint, smallest bigint"
    )
    # XXH64 of a single long is a bijection: it randomises the id order for the next step without collisions.
    return local_roots.groupBy("node").agg(xxhash64(F.min("smallest")).alias("merged"))


def find_connected_components(edges: DataFrame, block_size: int) -> DataFrame:
    """Label each `node` in a decade's edges with its `component`. The endpoints `a` and `b` are long ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each step hash-partitions the edges into
    blocks of about `block_size` and merges the nodes connected within a block. This shrinks the graph by a constant
    factor, so even a long chain fits in a single block after a logarithmic number of steps.
    """
    contractions = []
    while True:
        edges = materialize(edges)
        block_counts = edges.groupBy("decade").agg(
            ceil(count("*") / block_size).alias("n_blocks")
        )
        blocked_edges = DECADE_SCOPE.attach(edges, block_counts).selectExpr(
            "decade", "pmod(hash(a, b), n_blocks) AS block", "a", "b"
        )
        contraction = materialize(_contract_within_blocks(blocked_edges))
        if block_counts.filter("n_blocks > 1").isEmpty():
            break
        contractions.append(contraction)
        remapped_edges = (
            edges.join(contraction.toDF("a", "x"), "a")
            .join(contraction.toDF("b", "y"), "b")
            .filter("x <> y")
        )
        edges = remapped_edges.selectExpr(
            "decade", "least(x, y) AS a", "greatest(x, y) AS b"
        ).distinct()

    # A component's label combines the step that contracted it to a single node with that node's id. Propagate
    # labels back from the smallest graph to the original one.
    labels = contraction.selectExpr(
        "node", f"concat_ws(':', {len(contractions)}, merged) AS component"
    )
    for step, contraction in reversed(list(enumerate(contractions))):
        labelled = contraction.join(
            labels.toDF("merged", "component"), "merged", "left"
        )
        labels = labelled.selectExpr(
            "node", f"coalesce(component, concat_ws(':', {step}, merged)) AS component"
        )
    return labels


def find_word_families(collocations: DataFrame, block_size: int = 200_000) -> DataFrame:
    """Group each decade's words into families (components connected by collocations), named by their smallest word."""
    pairs = collocations.select(DECADE_PAIR_KEY)
    words = explode_by_word(pairs).select("decade", "word").distinct()
    nodes = materialize(words.withColumn("node", monotonically_increasing_id()))
    edges = _join_nodes(pairs, nodes).selectExpr(
        "decade", "source.node AS a", "target.node AS b"
    )
    members = materialize(
        nodes.join(find_connected_components(edges, block_size), "node")
    )
    families = members.groupBy("component").agg(
        F.min("word").alias("family"), count("*").alias("family_size")
    )
    return join_aggregate(members, families, ["component"]).select(
        "decade", "word", "family", "family_size"
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, hubs: DataFrame, damping: float
) -> DataFrame:
    """Return the `share` of each node's value sent to each `target` per step, and whether the target `is_dead_end`.

    The baseline value common to all words of a decade is stored once, in the decade's hub node. Words send their
    teleport mass to the hub, which propagates the baseline on behalf of all words. A word with no incoming edge has
    only the baseline, so it needs no transitions. Dangling nodes redistribute their whole value through the sink.
    """
    edge_transitions = _join_nodes(edges, nodes).selectExpr(
        "decade",
        "IF(source.is_reached, source.node, NULL) AS node",
        "source.slices",
        "target.node AS target",
        "target.slices AS target_slices",
        "target.weight IS NULL AS is_dead_end",
        f"{damping}D * npmi / source.weight AS share",
    )
    edge_transitions = materialize(edge_transitions, "zstd")
    target_columns = ["target", "target_slices", "is_dead_end"]
    incoming_shares = edge_transitions.groupBy("decade", *target_columns).agg(
        F.sum("share").alias("share")
    )
    internal_nodes = DECADE_SCOPE.attach(
        nodes.filter("is_reached AND weight IS NOT NULL"), hubs
    )
    hub_target = "hub", "hub_slices", "false"
    return (
        edge_transitions.filter("node IS NOT NULL")
        .union(
            internal_nodes.selectExpr(
                "decade", "node", "slices", *hub_target, f"(1 - {damping}D) / n_words"
            )
        )
        .union(
            DECADE_SCOPE.attach(incoming_shares, hubs).select(
                "decade", "hub", "hub_slices", *target_columns, "share"
            )
        )
        .union(
            hubs.selectExpr(
                "decade",
                "hub",
                "hub_slices",
                *hub_target,
                f"1 - {damping}D * n_sources / n_words",
            )
        )
        .union(hubs.selectExpr("decade", _SINK_ID_SQL, "1", *hub_target, "1 / n_words"))
    )


def _lump_dangling_nodes(transitions: DataFrame) -> DataFrame:
    """Lump each decade's dangling nodes into its sink (Ipsen and Selee, 2007). PageRank values are unaffected."""
    lumped = transitions.withColumn(
        "target", expr(f"IF(is_dead_end, {_SINK_ID_SQL}, target)")
    )
    return lumped.groupBy("node", "slices", "target", "target_slices").agg(
        F.sum("share").alias("share")
    )


def _salt_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.selectExpr(
        "node",
        "pmod(hash(target), slices) AS slice",
        "target",
        "target_slices",
        "share",
    )


def _pass_on(values: DataFrame, sliced: DataFrame) -> DataFrame:
    """Run one PageRank step over the salted transitions and return the updated node values."""
    replicated_values = values.selectExpr(
        "node", "explode(sequence(0, slices - 1)) AS slice", "value"
    )
    # Use a shuffle hash join to avoid sorting the transitions in every step.
    contributions = sliced.join(
        replicated_values.hint("shuffle_hash"), ["node", "slice"]
    ).groupBy("target", "target_slices")
    return contributions.agg(expr("sum(share * value)")).toDF("node", "slices", "value")


def compute_word_centrality(
    scores: DataFrame, steps: int = 20, damping: float = 0.85, slice_size: int = 50_000
) -> DataFrame:
    """Run exactly `steps` iterations of weighted PageRank over each decade's positively scored pairs.

    Each step is one join and one sum. To limit skew from very common words, a node's outgoing edges are salted into
    slices of about `slice_size` and its value is replicated to each. All steps but the last involve only words with
    both incoming and outgoing edges, whose transitions are cached and never reshuffled.
    """
    edges = scores.filter("npmi > 0").select(*DECADE_PAIR_KEY, "npmi")
    edges_by_word = explode_by_word(edges).groupBy("decade", "word")
    nodes = materialize(
        edges_by_word.agg(
            expr("sum(npmi) FILTER (WHERE is_first) AS weight"),
            expr(f"int(count_if(is_first) DIV {slice_size} + 1) AS slices"),
            expr("bool_or(NOT is_first) AS is_reached"),
        ).withColumn("node", monotonically_increasing_id()),
        "zstd",
    )
    hubs = materialize(
        nodes.groupBy("decade").agg(
            expr("-1L - decade AS hub"),
            expr(f"int(count(*) DIV {slice_size} + 1) AS hub_slices"),
            count("*").alias("n_words"),
            count("weight").alias("n_sources"),
        )
    )
    transitions = materialize(_build_transitions(edges, nodes, hubs, damping), "zstd")
    n_partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lumped = cache_partitioned(
        _salt_transitions(_lump_dangling_nodes(transitions)).repartition(
            n_partitions, "node", "slice"
        )
    )

    values = hubs.selectExpr(
        "hub AS node", "hub_slices AS slices", "1 / n_words AS value"
    )
    for step in range(1, steps + 1):
        values = _pass_on(
            values, lumped if step < steps else _salt_transitions(transitions)
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
            values = materialize(values)
    lumped.unpersist()

    baselines = values.filter("node < 0").selectExpr(
        "int(-1 - node) AS decade", "value AS common"
    )
    word_values = nodes.join(values.select("node", "value"), "node", "left")
    return DECADE_SCOPE.attach(word_values, baselines).selectExpr(
        "decade", "word", "coalesce(value, 0) + common AS centrality"
    )
