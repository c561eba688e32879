"""Skip-bigrams: word pairs that co-occur within a token window, adjacent or not (Smadja, 1993)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
)

from wordpairs.functions.words import ENGLISH, is_word
from wordpairs.operators.cleaning import remove_stopwords
from wordpairs.operators.joins import DECADE_PAIR_KEY
from wordpairs.operators.text import tokenize_dated_pages, explode_token_windows

# This much text yields a few million distinct pairs, which one task can aggregate in memory.
_TASK_TEXT_BYTES = 4 << 20


def _repartition_by_text_size(pages: DataFrame) -> DataFrame:
    """Repartition pages by total text size. The exploded pairs are far larger and would spill with file-based partitions."""
    texts = pages.select("year", "text")
    n_partitions = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _TASK_TEXT_BYTES + 1
    return texts.repartition(
        max(n_partitions, pages.sparkSession.sparkContext.defaultParallelism)
    )


def count_skip_bigrams(
    pages: DataFrame,
    stopwords: DataFrame,
    max_distance: int = 5,
    alphabet: str = ENGLISH,
) -> DataFrame:
    """Count ordered pairs of valid words that are 1 to `max_distance` tokens apart on a page, per decade.

    `c12` is the total count, `by_distance` the count at each distance, and `mean_distance` the average distance.
    Stop words and punctuation form no pairs, but count towards the distance.
    """
    distances = range(1, max_distance + 1)
    tokenized = tokenize_dated_pages(_repartition_by_text_size(pages))
    padded = tokenized.withColumn(
        "tokens", concat("tokens", array_repeat(lit(""), max_distance - 1))
    )
    windows = explode_token_windows(padded, "decade", length=max_distance + 1).filter(
        is_word("w1", alphabet)
    )
    next_tokens = array(
        [
            struct(lit(distance).alias("distance"), col(f"w{distance + 1}").alias("w2"))
            for distance in distances
        ]
    )
    occurrences = remove_stopwords(
        windows.select("decade", "w1", inline(next_tokens)).filter(
            is_word("w2", alphabet)
        ),
        stopwords,
    )
    by_distance = array(
        [count_if(col("distance") == distance) for distance in distances]
    ).alias("by_distance")
    counts = {distance: col("by_distance")[distance - 1] for distance in distances}
    c12 = sum(counts.values())
    total_distance = sum(distance * count for distance, count in counts.items())
    pairs = occurrences.groupBy(DECADE_PAIR_KEY).agg(by_distance)
    return pairs.select(
        *DECADE_PAIR_KEY,
        c12.alias("c12"),
        "by_distance",
        (total_distance / c12).alias("mean_distance"),
    )
