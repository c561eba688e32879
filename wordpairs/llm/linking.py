"""Link similar texts within neighbourhoods of any size, without generating all pairs.

Texts are compared in cells of bounded size, each holding one or two tiles. Within a cell, pairs are screened by
estimated union size and verified by exact Jaccard similarity. Texts that are already connected are not compared, and
only a spanning forest is emitted. A small neighbourhood fits in one cell. A large one is processed in stages:

1. Prune texts with too many unique shingles to be similar to any other, such as templated pages.
2. Hash-partition the rest into tiles, replicating the most representative text to each. Repeat with a new seed while
   this still links many texts. This resolves very large groups of near-duplicates.
3. If many texts remain outside the main component, regroup all texts into small buckets with `split_large_buckets`.
   This resolves mixtures of the same few passages.
4. In each bucket, compare the texts outside the main component with all others, tile by tile, so no link is missed.
"""

from dataclasses import dataclass
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from wordpairs.llm.batches import Columns, map_chunks, map_groups
from wordpairs.llm.bottom_k import ShingleSimilarity
from wordpairs.llm.components import connected_components
from wordpairs.llm.crowds import split_large_buckets
from wordpairs.operators.joins import broadcast_if_small, join_aggregate, join_in_tiles
from wordpairs.sources.scratch import materialize

_MEMBER_COLUMNS = ["neighbourhood", "node", "n_shingles", "n_own", "component"]
_CELL_KEY = ["neighbourhood", "first_tile", "second_tile"]
_LINK_SCHEMA = "node bigint, component bigint"
_CANDIDATE_SCHEMA = (
    f"{' bigint, '.join(_CELL_KEY)} bigint, {_LINK_SCHEMA}, place int, partners binary"
)
# A long text occupies one tile slot for each block of this many shingles.
_SHINGLES_PER_SLOT = 1000
# Approximate upper limit on the number of cells that one task replicates a text to.
_COPIES_PER_TASK = 1000
# A node id is eight bytes, so broadcasting this many is still far cheaper than shuffling the texts they select.
_MAX_BROADCAST_NODES = 1_000_000


def _screen_candidates(cell: pa.Table, similarity: ShingleSimilarity) -> Columns:
    """Return the cell's candidate nodes, each with a `partners` bitmap of earlier candidates, indexed by `place`."""
    cell = cell.sort_by([("tile", "ascending"), ("node", "ascending")])
    components = cell["component"].to_numpy()
    tiles = cell["tile"].to_numpy()
    pair_mask = np.tril(components[:, None] != components)
    if cell["first_tile"][0] != cell["second_tile"][0]:
        pair_mask &= tiles[:, None] != tiles
    pairs = similarity.plausible_pairs(
        cell["sketch"].combine_chunks(), cell["n_shingles"].to_numpy(), pair_mask
    )
    candidates = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
    partners = [
        row.tobytes() for row in np.packbits(pairs[candidates][:, candidates], axis=1)
    ]
    passthrough = {
        name: cell[name].take(candidates) for name in (*_CELL_KEY, "node", "component")
    }
    return {**passthrough, "place": np.arange(len(candidates)), "partners": partners}


def _verify_candidates(cell: pa.Table, similarity: ShingleSimilarity) -> Columns:
    """Verify candidate pairs by exact Jaccard similarity, and map each component to the smallest one linked to it."""
    cell = cell.sort_by("place")
    shingle_sets = similarity.exact_sets(cell["text"].combine_chunks())
    labels = cell["component"].to_numpy().copy()
    in_current = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, bool)
    for i, (shingles, bitmap) in enumerate(
        zip(shingle_sets, cell["partners"].to_pylist(), strict=True)
    ):
        in_current[shingles] = True
        for j in np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8))
        ).tolist():
            if labels[j] != labels[i]:
                n_common = np.count_nonzero(in_current[shingle_sets[j]])
                if 100 * n_common >= similarity.percent * (
                    len(shingles) + len(shingle_sets[j]) - n_common
                ):
                    lower, higher = sorted((labels[i], labels[j]))
                    labels[labels == higher] = lower
        in_current[shingles] = False
    return {"node": cell["component"], "component": labels}


def _total_slots() -> Column:
    return F.sum(ceil(col("n_shingles") / _SHINGLES_PER_SLOT)).alias("seats")


def _unresolved_members(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the members that could still gain a link, joined to a summary of their neighbourhood.

    The summary has the total slot count (`seats`), the largest component (`main`), its slot count (`main_seats`) and
    its most representative node (`guest`).

    Members are pruned by an upper bound on Jaccard similarity. A text's unique shingles count towards the union of any
    pair but never its intersection. The other text has at least the neighbourhood's minimum number of unique shingles,
    and is at least as large as its smallest text.
    """
    representative = F.min(struct(expr("n_own / n_shingles"), "node")).alias("typical")
    minimums = F.min("n_own").alias("fewest"), F.min("n_shingles").alias("smallest")
    component_stats = members.groupBy("neighbourhood", "component").agg(
        F.count("*").alias("size"), representative, _total_slots(), *minimums
    )
    main = F.min(struct(-col("size"), "typical", "component", "seats"))
    summaries = component_stats.groupBy("neighbourhood").agg(
        F.sum("seats").alias("seats"),
        main.component.alias("main"),
        main.seats.alias("main_seats"),
        main.typical.node.alias("guest"),
        *(F.min(name).alias(name) for name in ("fewest", "smallest")),
    )
    enriched = join_aggregate(
        members.select(_MEMBER_COLUMNS),
        summaries.filter("seats > main_seats"),
        ["neighbourhood"],
    )
    could_link = f"100 * (n_shingles - n_own) >= {threshold_pct} * greatest(n_shingles + fewest, smallest + n_own)"
    return materialize(enriched.filter(could_link))


def _cells_within_tiles(members: DataFrame, tile_slots: int, seed: int) -> DataFrame:
    n_tiles = f"ceil(seats / {tile_slots})"
    tiles = f"IF(node = guest, sequence(0, {n_tiles} - 1), array(pmod(xxhash64(node, {seed}), {n_tiles})))"
    return members.selectExpr("*", f"explode({tiles}) AS tile").withColumn(
        "opposite", col("tile")
    )


def _cells_across_tiles(members: DataFrame, tile_slots: int) -> DataFrame:
    """Pair each tile outside the main component with itself and every other tile. These tiles are numbered first."""
    n_main = f"ceil(main_seats / {tile_slots})"
    n_outside = f"ceil((seats - main_seats) / {tile_slots})"
    tile = f"IF(component = main, {n_outside} + pmod(xxhash64(node), {n_main}), pmod(xxhash64(node), {n_outside}))"
    paired_tiles = f"sequence(0, {n_outside} + IF(component = main, 0, {n_main}) - 1)"
    return members.selectExpr(
        "*", f"{tile} AS tile", f"explode({paired_tiles}) AS opposite"
    )


@dataclass(frozen=True)
class Linker:
    """Links similar texts in the materialized `profiles` (`node`, `text`, `sketch`). A cell holds up to two tiles."""

    profiles: DataFrame
    similarity: ShingleSimilarity
    tile_seats: int

    def components(self, members: DataFrame) -> DataFrame:
        """Return the `connected_components` of similar pairs in materialized `neighbourhood, node, n_shingles` rows."""
        # Larger tiles raise the per-node cost of within-tile comparisons but lower that of cross-tile ones.
        small_tile_slots = max(self.tile_seats // 8, 2)
        is_large = col("seats") > small_tile_slots
        members = self._with_own_shingles(members, is_large).withColumn(
            "component", col("node")
        )
        members = _unresolved_members(members, self.similarity.percent)

        components = members.select("node", "component").limit(0)
        prev_n_outside = inf
        for seed in count():
            components = self._connect(
                _cells_within_tiles(members, small_tile_slots, seed), components
            )
            labelled = (
                members.filter(is_large)
                .drop("component")
                .join(components, "node", "left")
            )
            labelled = labelled.withColumn("component", coalesce("component", "node"))
            members = _unresolved_members(labelled, self.similarity.percent)
            n_outside, max_outside_slots = members.selectExpr(
                "count_if(component <> main)", "max(seats - main_seats)"
            ).first()
            if not n_outside:
                return components
            if max_outside_slots <= self.tile_seats or 2 * n_outside > prev_n_outside:
                buckets = (
                    members
                    if max_outside_slots <= self.tile_seats
                    else self._regrouped(members)
                )
                return self._connect(
                    _cells_across_tiles(buckets, self.tile_seats), components
                )
            prev_n_outside = n_outside

    def _shingle_sets(self, members: DataFrame) -> DataFrame:
        """Return all hashed `shingles` for each distinct `node` in `members`."""
        similarity = self.similarity

        def hash_shingles(chunk: pa.RecordBatch) -> Columns:
            return {
                "node": chunk["node"],
                "shingles": list(similarity.hashed_sets(chunk["text"])),
            }

        nodes = broadcast_if_small(members.select("node"), _MAX_BROADCAST_NODES)
        texts = self.profiles.join(nodes, "node", "left_semi").select("node", "text")
        return map_chunks(texts, hash_shingles, "node bigint, shingles array<bigint>")

    def _regrouped(self, members: DataFrame) -> DataFrame:
        threshold_pct = self.similarity.percent
        buckets = split_large_buckets(
            members, self._shingle_sets(members), threshold_pct, self.tile_seats
        )
        return _unresolved_members(
            buckets.join(
                members.select(_MEMBER_COLUMNS).drop("neighbourhood").distinct(), "node"
            ),
            threshold_pct,
        )

    def _with_own_shingles(self, members: DataFrame, is_large: Column) -> DataFrame:
        """Add `n_own`: the number of shingles unique to a text among those in large neighbourhoods, or 0 elsewhere."""
        large_neighbourhoods = materialize(
            members.groupBy("neighbourhood").agg(_total_slots()).filter(is_large)
        )
        if large_neighbourhoods.isEmpty():
            return members.withColumn("n_own", lit(0))
        members = members.join(
            broadcast_if_small(large_neighbourhoods), "neighbourhood", "left"
        )
        shingle_sets = self._shingle_sets(members.filter(is_large))
        by_shingle = shingle_sets.select(
            "node", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.count("*").alias("holders"), F.min("node").alias("node")
        ).filter("holders = 1")
        with_counts = members.join(
            unique_shingles.groupBy("node").count(), "node", "left"
        )
        return materialize(
            with_counts.withColumn("n_own", zeroifnull(when(is_large, col("count"))))
        )

    def _connect(self, assignments: DataFrame, components: DataFrame) -> DataFrame:
        """Merge each cell's links into `components`. Sketches are joined to all rows, texts only to candidates."""
        similarity = self.similarity
        tiles = (
            "least(tile, opposite) AS first_tile",
            "greatest(tile, opposite) AS second_tile",
        )
        cells = assignments.selectExpr(
            "neighbourhood", *tiles, "tile", "node", "component", "n_shingles"
        )
        has_many_tiles = (
            cells.filter(col("second_tile") >= _COPIES_PER_TASK).count() > 0
        )

        def join_profiles(df: DataFrame, column: str) -> DataFrame:
            profiles = self.profiles.select("node", column)
            if has_many_tiles:
                return join_in_tiles(
                    materialize(df), profiles, ["node"], _COPIES_PER_TASK
                )
            return df.join(profiles, "node")

        candidates = map_groups(
            join_profiles(cells, "sketch"),
            _CELL_KEY,
            lambda cell: _screen_candidates(cell, similarity),
            _CANDIDATE_SCHEMA,
        )
        links = map_groups(
            join_profiles(candidates, "text"),
            _CELL_KEY,
            lambda cell: _verify_candidates(cell, similarity),
            _LINK_SCHEMA,
        )
        return connected_components(components.union(links))
