"""Locate collocations in page text, build concordances and detect longer phrases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    row_number,
    size,
    sort_array,
    when,
)

from wordpairs.functions.measures import round_score, meets_threshold
from wordpairs.functions.periods import is_valid_year
from wordpairs.functions.words import is_word
from wordpairs.operators.cleaning import flag_words
from wordpairs.operators.counting import with_totals, word_counts
from wordpairs.operators.joins import (
    DECADE_PAIR_KEY,
    PAIR_KEY,
    PERIOD_SCOPE,
    TILE_ROWS,
    broadcast_if_small,
    join_aggregate,
    join_in_tiles,
)
from wordpairs.operators.ranking import top_k
from wordpairs.operators.scoring import with_npmi
from wordpairs.operators.text import (
    tokenize_dated_pages,
    mark_non_overlapping,
    explode_token_windows,
)
from wordpairs.sources.scratch import materialize, release


def find_hits(
    pages: DataFrame, collocations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return every `page_id` and `position` at which a collocation of the page's decade occurs."""
    bigrams = explode_token_windows(
        tokenize_dated_pages(pages), "decade", "page_id", *extra_columns
    )
    return bigrams.join(
        materialize(collocations.select(DECADE_PAIR_KEY)), DECADE_PAIR_KEY, "left_semi"
    )


def build_concordance(
    pages: DataFrame, collocations: DataFrame, max_examples: int = 3, width: int = 5
) -> DataFrame:
    """Return the first `max_examples` hits of each collocation, with up to `width` context tokens on either side.

    Hits are ranked without their text. Context is extracted only from the pages of the selected hits.
    """
    hits = materialize(find_hits(pages, collocations))
    hit_counts = hits.groupBy(DECADE_PAIR_KEY).agg(count("*").alias("n_hits"))
    selected_hits = top_k(
        hits, DECADE_PAIR_KEY, ["page_id", "position"], max_examples, "hit_no"
    ).join(hit_counts, DECADE_PAIR_KEY)
    # Collect hits per page to avoid copying its tokens to every hit. The list is bounded by the page's token count.
    hits_by_page = selected_hits.groupBy("page_id").agg(
        expr("collect_list(struct(w1, w2, hit_no, n_hits, position)) AS hits")
    )
    hits_with_tokens = tokenize_dated_pages(
        pages.join(hits_by_page, "page_id")
    ).selectExpr("decade", "page_id", "tokens", "inline(hits)")
    n_before = f"least({width}, position - 1)"
    return hits_with_tokens.selectExpr(
        *DECADE_PAIR_KEY,
        "hit_no",
        "n_hits",
        "page_id",
        "position",
        f"array_join(slice(tokens, position - {n_before}, {n_before}), ' ') AS left_context",
        f"array_join(slice(tokens, position + 2, {width}), ' ') AS right_context",
    )


def tag_pages(pages: DataFrame, collocations: DataFrame) -> DataFrame:
    """Tag each dated page with the `positions` of its decade's collocations, matched left to right without overlaps."""
    marked_hits = mark_non_overlapping(
        find_hits(pages, collocations), lit(True)
    ).filter("marked")
    positions = marked_hits.groupBy("page_id").agg(
        sort_array(collect_list("position")).alias("found")
    )
    token_counts = tokenize_dated_pages(pages).select(
        "page_id", size("tokens").alias("n_tokens")
    )
    tagged = token_counts.join(positions, "page_id", "left").withColumn(
        "positions", expr("coalesce(found, array())")
    )
    return tagged.selectExpr(
        "page_id", "n_tokens", "size(positions) AS n_marked", "positions"
    )


def extract_key_phrases(
    pages: DataFrame, collocations: DataFrame, k: int = 10
) -> DataFrame:
    """Return each book's top `k` collocations by TF-IDF, with the page numbers on which they occur.

    A pair's `weight` is its hit count in the book times log(dated books / books containing the pair).
    """
    dated_pages = pages.filter(is_valid_year() & isnotnull("text"))
    n_dated_books = dated_pages.select("book_id").distinct().count()
    grouped_hits = find_hits(pages, collocations, "book_id", "page_no").groupBy(
        "book_id", *PAIR_KEY
    )
    page_nos = sort_array(collect_set("page_no")).alias("page_nos")
    term_counts = materialize(grouped_hits.agg(count("*").alias("n_hits"), page_nos))
    frequencies = join_aggregate(
        term_counts,
        term_counts.groupBy(PAIR_KEY).agg(count("*").alias("n_books")),
        PAIR_KEY,
    )
    tf_idf = frequencies.withColumn(
        "weight", col("n_hits") * log(n_dated_books / col("n_books"))
    )
    top_phrases = top_k(
        tf_idf, ["book_id"], [round_score("weight").desc(), *PAIR_KEY], k
    )
    return top_phrases.select(
        "book_id", "rank", *PAIR_KEY, "n_hits", "n_books", "weight", "page_nos"
    )


def chain_collocations(
    collocations: DataFrame, min_count: int = 5, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Join (w1, w2) to (w2, w3) where their counts are within a factor of two, which suggests a single phrase.

    The bit lengths of such counts differ by at most one. Adding the bit length to the join key prunes
    combinations around a common middle word that could never match, and tiling spreads the rest across tasks.
    """
    frequent = collocations.filter(col("c12") >= min_count)
    pairs = materialize(
        frequent.selectExpr(*DECADE_PAIR_KEY, "c12", "npmi", "length(bin(c12)) AS bits")
    )
    left_pairs = pairs.selectExpr(
        *DECADE_PAIR_KEY,
        "c12 AS left_count",
        "npmi AS left_npmi",
        "explode(sequence(bits - 1, bits + 1)) AS right_bits",
    )
    right_pairs = pairs.selectExpr(
        "decade",
        "w1 AS w2",
        "w2 AS w3",
        "c12 AS right_count",
        "npmi",
        "bits AS right_bits",
    )
    chains = join_in_tiles(
        left_pairs, right_pairs, ["decade", "w2", "right_bits"], tile_rows
    )
    return chains.filter(
        "abs(left_count - right_count) <= least(left_count, right_count)"
    ).selectExpr(
        *DECADE_PAIR_KEY,
        "w3",
        "left_count",
        "right_count",
        "least(left_npmi, npmi) AS npmi",
    )


def with_page_hits(phrases: DataFrame, pages: DataFrame) -> DataFrame:
    """Add `page_hits`, the number of times each three-word phrase occurs on the pages of its decade.

    Only trigrams that start with the first two words of some phrase are counted.
    """
    trigram_key = [*DECADE_PAIR_KEY, "w3"]
    phrases = materialize(phrases)
    prefixes = broadcast_if_small(
        materialize(phrases.select(DECADE_PAIR_KEY).distinct())
    )
    trigrams = explode_token_windows(
        tokenize_dated_pages(pages), "decade", length=3
    ).join(prefixes, DECADE_PAIR_KEY, "left_semi")
    hit_counts = (
        materialize(trigrams.select(trigram_key))
        .groupBy(trigram_key)
        .agg(count("*").alias("page_hits"))
    )
    return phrases.join(hit_counts, trigram_key, "left").fillna({"page_hits": 0})


def _build_initial_units(pages: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return one row per valid, non-stop word `w1`. `w2` is the next token if it also qualifies, otherwise null."""
    padded = tokenize_dated_pages(pages).withColumn(
        "tokens", array_append("tokens", "")
    )
    flagged = flag_words(explode_token_windows(padded, "page_id"), stopwords)
    valid_tokens = flagged.filter(is_word("w1") & ~col("w1_listed"))
    return valid_tokens.selectExpr(
        "page_id", "position", "w1", "IF(clean_words, w2, NULL) AS w2"
    )


def _find_cohesive_pairs(
    units: DataFrame, min_count: int, min_npmi: float
) -> DataFrame:
    pair_counts = (
        units.filter("w2 IS NOT NULL").groupBy(PAIR_KEY).agg(count("*").alias("c12"))
    )
    period_counts = materialize(pair_counts.withColumn("period_start", lit(0)))
    scored = with_npmi(
        with_totals(
            period_counts,
            materialize(word_counts(period_counts, PERIOD_SCOPE)),
            PERIOD_SCOPE,
        )
    )
    return scored.filter(
        (col("c12") >= min_count) & meets_threshold("npmi", min_npmi)
    ).selectExpr(*PAIR_KEY, "true AS cohesive")


def _merge_cohesive_units(units: DataFrame, cohesive_pairs: DataFrame) -> DataFrame:
    """Merge adjacent units that form a cohesive pair, left to right, and pair each remaining unit with the next."""
    page_window = Window.partitionBy("page_id").orderBy("position")
    marked = mark_non_overlapping(
        units.join(cohesive_pairs, PAIR_KEY, "left"), isnotnull("cohesive")
    )
    merged = marked.select(
        "page_id",
        "position",
        expr("IF(marked, concat(w1, ' ', w2), w1) AS unit"),
        when(col("marked"), lead("w2").over(page_window))
        .otherwise(col("w2"))
        .isNotNull()
        .alias("has_next"),
        lag("marked", default=False).over(page_window).alias("absorbed"),
    )
    return merged.filter("NOT absorbed").select(
        "page_id",
        row_number().over(page_window).alias("position"),
        col("unit").alias("w1"),
        when(col("has_next"), lead("unit").over(page_window)).alias("w2"),
    )


def grow_phrases(
    pages: DataFrame,
    stopwords: DataFrame,
    passes: int = 3,
    min_count: int = 5,
    min_npmi: float = 0.5,
) -> DataFrame:
    """Find phrases of up to 2 ** `passes` words by repeatedly scoring adjacent units and merging the cohesive ones.

    Implements the phrase learning of Mikolov et al. (2013), with NPMI as the score.
    """
    units = _build_initial_units(pages, stopwords)
    merge_inputs = ()
    for _ in range(passes):
        materialized_units = materialize(units)
        release(*merge_inputs)
        merge_inputs = materialized_units, materialize(
            _find_cohesive_pairs(materialized_units, min_count, min_npmi)
        )
        units = _merge_cohesive_units(*merge_inputs)
    phrases = (
        units.filter("contains(w1, ' ')").groupBy(col("w1").alias("phrase")).count()
    )
    return phrases.selectExpr(
        "phrase", "size(split(phrase, ' ')) AS n_words", "count AS occurrences"
    )
