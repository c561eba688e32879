"""Measure the overlap between document filters by counting what each removes under every filter ordering.

The results depend only on which filters a document fails, encoded as a bitmask, so documents are pre-aggregated once
by part and mask. Each group is then evaluated against the array of all orderings, which is a literal and so is
broadcast with the plan. This gives a struct of weighted counts per ordering and step, and these are summed element-wise
within each part. Only the groups are shuffled, never their hundreds of structs. Everything runs as Spark SQL.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    from_json,
    get,
    getbit,
    length,
    lit,
    posexplode,
    regexp_count,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from wordpairs.llm.batches import select_texts
from wordpairs.llm.words import extract_words
from wordpairs.sources.scratch import materialize

STANDARD_FILTERS = "ABCDE"
# Seven filters would need 35,280 steps across all orderings, for each of 128 masks.
MAX_FILTERS = 6


def flag_standard_failures(docs: DataFrame, part_col: str = "lang") -> DataFrame:
    """Return each row's `doc_id`, `part` (as a string, empty if null) and a failure flag for each of five filters.

    `A`: under 100 words. `B`: under 80% of the words are distinct. `C`: over 10% of the characters are A-Z. `D`:
    contains one of `#$%&*|`. `E`: a smaller id in any part has the same text. Null text is treated as empty. Null ids
    are excluded from the id comparison and never fail `E`. Repeating a row with the same id does not trigger `E`.
    """
    text, words = col("text"), col("words")
    texts = select_texts(
        docs, coalesce(docs[part_col].cast("string"), lit("")).alias("part")
    )
    failures = {
        "A": size(words) < 100,
        "B": 100 * size(array_distinct(words)).cast("long")
        < 80 * size(words).cast("long"),
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 10 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "digest": unhex(sha2(text, 256)),
    }
    flagged = materialize(
        texts.withColumn("words", extract_words(text))
        .withColumns(failures)
        .drop("text", "words")
    )
    # Including the id in the join key avoids skew by spreading duplicates of one text across tasks.
    min_ids = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_first")
    )
    joined = flagged.join(min_ids, ["doc_id", "digest"], "left")
    return joined.selectExpr(
        "doc_id", "part", *"ABCD", "is_first IS NULL AND doc_id IS NOT NULL AS E"
    )


def with_label_flags(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Set `good` and `toxic` to whether any label for the id has a `quality` or `toxic` of 1. Null if unlabelled."""
    flags = labels.groupBy("doc_id").agg(
        expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
    )
    return df.drop("good", "toxic").join(flags, "doc_id", "left")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _step_counts(group: Column, order: Column, loss_names: Sequence[str]) -> Column:
    """Return a struct of document counts per step for one mask group under one filter ordering."""
    mask, n_docs = group.mask, group.n_docs

    def apply_filter(state: Column, filter_idx: Column) -> Column:
        fails = getbit(mask, filter_idx) == 1
        is_removed = fails & state.alive
        metrics = {
            "kept": (state.alive & ~fails, n_docs),
            "removed": (is_removed, n_docs),
            "redundant": (fails & ~state.alive, n_docs),
            "unique_fails": (fails & (bit_count(mask) == 1), n_docs),
            **{
                name: (is_removed, group.marked[i]) for i, name in enumerate(loss_names)
            },
        }
        counts = struct(
            [
                when(cond, count).otherwise(0).alias(name)
                for name, (cond, count) in metrics.items()
            ]
        )
        return struct(
            (state.alive & ~fails).alias("alive"),
            array_append(state.steps, counts).alias("steps"),
        )

    fields = ", ".join(
        f"{_quote_identifier(name)}: bigint" for name in _counts(loss_names)
    )
    initial = struct(
        lit(True).alias("alive"),
        array().cast(f"array<struct<{fields}>>").alias("steps"),
    )
    return aggregate(order, initial, apply_filter, lambda state: state.steps)


def _counts(loss_names: Sequence[str]) -> list[str]:
    return ["kept", "removed", "redundant", "unique_fails", *loss_names]


def _elementwise_sum(
    groups: Column, to_counts: Callable[[Column], Column], fields: Sequence[str]
) -> Column:
    """Map each group to an array of structs and sum the arrays element-wise, expanding one group at a time."""

    def add(left: Column, right: Column) -> Column:
        return struct([(left[name] + right[name]).alias(name) for name in fields])

    remaining = F.slice(groups, 2, size(groups))
    return aggregate(
        remaining,
        to_counts(groups[0]),
        lambda acc, group: zip_with(acc, to_counts(group), add),
    )


def audit_filters(
    failures: DataFrame,
    filters: Sequence[str],
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, with that step's `filter` and these row counts:

    - `kept` after the step, `removed` by it, and `redundant`: rows that fail its filter but were removed earlier;
    - `unique_fails`: rows that fail only this filter;
    - one column per name in `losses`: removed rows that satisfy that condition;
    - `shapley`: rows the filter removes, summed over all orderings. Divide by their number for the Shapley value.

    `failures` has `part` and a boolean column per filter. `filter_order` is the filter names joined by `separator`.
    Null flags and conditions are false, a null part is its own group, and duplicate rows each count. Empty input
    returns no rows.
    """
    if not 0 < len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} different filters")
    losses, n_filters = losses or {}, len(filters)
    orders = from_json(
        lit(json.dumps(list(permutations(range(n_filters))))), "array<array<int>>"
    )

    mask = sum(
        when(col(_quote_identifier(name)), 1 << i).otherwise(0)
        for i, name in enumerate(filters)
    )
    loss_counts = array([count_if(cond) for cond in losses.values()]).cast(
        "array<bigint>"
    )
    groups = failures.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("n_docs"), loss_counts.alias("marked")
    )
    # Groups are small but expensive to evaluate. An explicit partition count stops AQE coalescing them into one task.
    repartitioned = groups.repartition(
        int(failures.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part"
    )
    # The collected list is bounded: a part has at most one group per mask.
    by_part = repartitioned.groupBy("part").agg(
        collect_list(struct("mask", "n_docs", "marked")).alias("cells")
    )

    def to_counts(group: Column) -> Column:
        return flatten(
            transform(orders, lambda ordering: _step_counts(group, ordering, [*losses]))
        )

    totals = by_part.select(
        "part",
        _elementwise_sum(col("cells"), to_counts, _counts([*losses])).alias("steps"),
    )

    def sum_removed(filter_idx: int) -> Column:
        per_step = zip_with(
            flatten(orders),
            "steps",
            lambda i, step: when(i == filter_idx, step.removed).otherwise(0),
        )
        return aggregate(
            per_step, lit(0).cast("long"), lambda acc, removed: acc + removed
        )

    with_shapley = totals.withColumn(
        "shapley", array([sum_removed(i) for i in range(n_filters)])
    )
    steps = with_shapley.select(
        "part", "shapley", posexplode("steps").alias("place", "counts")
    )
    order = get(orders, (col("place") / n_filters).cast("int"))
    step = col("place") % n_filters
    names = lit(list(filters))
    filter_idx = get(order, step)
    return steps.select(
        "part",
        array_join(transform(order, lambda i: get(names, i)), separator).alias(
            "filter_order"
        ),
        (step + 1).alias("step"),
        "counts.*",
        get("shapley", filter_idx).alias("shapley"),
        get(names, filter_idx).alias("filter"),
    )
