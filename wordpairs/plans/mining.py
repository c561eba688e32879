"""The pipeline from records to collocations. Intermediate results that are read twice are materialized."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from wordpairs.functions.words import ENGLISH, HEBREW
from wordpairs.operators.cleaning import clean_ngrams
from wordpairs.operators.counting import (
    bigram_counts,
    pair_counts,
    sum_with_totals,
    with_totals,
    word_counts,
)
from wordpairs.operators.joins import DECADE_SCOPE, DECADE_PAIR_KEY, PAIR_KEY, Scope
from wordpairs.operators.ranking import sort_collocations, top_k_per_decade
from wordpairs.operators.scoring import score_pairs
from wordpairs.operators.selection import (
    Thresholds,
    select_collocations,
    with_threshold_flags,
)
from wordpairs.sources.scratch import materialize


def score_counts(counts: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Prune and score pair counts. `counts` is read twice, so materialize it first."""
    return score_pairs(
        with_totals(counts, materialize(word_counts(counts, scope)), scope)
    )


def score_partial_counts(
    partial_counts: DataFrame, scope: Scope = DECADE_SCOPE, summed: bool = False
) -> DataFrame:
    """Sum, prune and score materialized counts that may have a few rows per pair. Other columns are dropped."""
    return score_pairs(sum_with_totals(partial_counts, scope, summed))


def top_pairs_per_period(
    clean_records: DataFrame, scope: Scope, k: int = 10
) -> DataFrame:
    """Return the `k` highest-scoring pairs of each period, without applying thresholds."""
    scores = score_partial_counts(
        materialize(pair_counts(clean_records, scope), "zstd"), scope, summed=True
    )
    return top_k_per_decade(scores, k, scope).select(
        scope.key("rank", *PAIR_KEY, "c12", "npmi")
    )


@dataclass(frozen=True)
class MiningPipeline:
    """DataFrames derived from materialized pair counts. Each step is built once, on first access.

    Every step preserves its input columns, so a collocation still has its four counts.
    """

    counts: DataFrame
    thresholds: Thresholds
    scope: Scope = DECADE_SCOPE

    @cached_property
    def words(self) -> DataFrame:
        """Each word's counts in first and second position."""
        return materialize(word_counts(self.counts, self.scope))

    @cached_property
    def statistics(self) -> DataFrame:
        """All pairs, with the totals `n`, `c1` and `c2`."""
        return with_totals(self.counts, self.words, self.scope)

    @cached_property
    def scores(self) -> DataFrame:
        """The pairs that remain after pruning, with `npmi`."""
        return materialize(score_pairs(self.statistics))

    @cached_property
    def tested(self) -> DataFrame:
        """All scored pairs, with a flag for each threshold and the `selected` flag."""
        return with_threshold_flags(self.scores, self.thresholds, self.scope)

    @cached_property
    def collocations(self) -> DataFrame:
        """The scored pairs that meet either threshold."""
        return select_collocations(self.scores, self.thresholds, self.scope)


def build_mining_pipeline(
    ngrams: DataFrame,
    stopwords: DataFrame,
    thresholds: Thresholds,
    alphabet: str = ENGLISH,
) -> MiningPipeline:
    """Clean and count yearly records in a single pass, and build a pipeline from the counts."""
    return MiningPipeline(
        materialize(bigram_counts(clean_ngrams(ngrams, stopwords, alphabet))),
        thresholds,
    )


def extract_collocations(
    ngrams: DataFrame,
    stopwords: DataFrame,
    thresholds: Thresholds,
    alphabet: str = ENGLISH,
) -> DataFrame:
    """Return each decade's collocations, sorted by descending score."""
    collocations = build_mining_pipeline(
        ngrams, stopwords, thresholds, alphabet
    ).collocations
    return sort_collocations(collocations.select(*DECADE_PAIR_KEY, "npmi"))


def extract_hebrew(
    ngrams: DataFrame, stopwords: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Run `extract_collocations` with the unpointed Hebrew alphabet."""
    return extract_collocations(ngrams, stopwords, thresholds, HEBREW)
