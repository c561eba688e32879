"""Stop word list maintenance: measure what the list removes, suggest additions and assess revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, expr

from wordpairs.functions.words import ENGLISH, fold_case
from wordpairs.operators.cleaning import flag_words
from wordpairs.operators.counting import explode_by_word
from wordpairs.operators.ranking import top_k


def measure_stop_word_impact(
    ngrams: DataFrame, stopwords: DataFrame, alphabet: str = ENGLISH
) -> DataFrame:
    """Count the records and occurrences each stop word removes, and the occurrences `regained` by unlisting only it."""
    removed = flag_words(ngrams, stopwords, alphabet).filter("w1_listed OR w2_listed")
    removal_causes = removed.selectExpr(
        "occurrences",
        "alphabetic",
        "IF(w1_listed AND w2_listed AND w1 <> w2, array(w1, w2), array(IF(w1_listed, w1, w2))) AS causes",
    )
    impact = (
        removal_causes.withColumn("word", explode("causes"))
        .groupBy("word")
        .agg(
            count("*").alias("n_records"),
            F.sum("occurrences").alias("occurrences"),
            expr(
                "sum(IF(alphabetic AND size(causes) = 1, occurrences, 0)) AS regained"
            ),
        )
    )
    return stopwords.select("word").distinct().join(impact, "word", "left").fillna(0)


def find_stop_word_candidates(
    pairs: DataFrame, stopwords: DataFrame, k: int = 100
) -> DataFrame:
    """Return the `k` words in `all_time_counts` with the most distinct neighbours, as likely stop words."""
    word_stats = (
        explode_by_word(pairs)
        .groupBy("word")
        .agg(count("*").alias("n_partners"), F.sum("c12").alias("occurrences"))
    )
    top_words = top_k(word_stats, [], [desc("n_partners"), "word"], k).withColumn(
        "lower", fold_case("word")
    )
    stopword_lookup = stopwords.selectExpr("word AS lower", "true AS listed").distinct()
    return top_words.join(stopword_lookup, "lower", "left").selectExpr(
        "rank",
        "word",
        "n_partners",
        "occurrences",
        "listed IS NOT NULL AS lower_is_listed",
    )


def flag_direct_changes(
    changes: DataFrame, old_stopwords: DataFrame, new_stopwords: DataFrame
) -> DataFrame:
    """Add `direct`: true if either word is on exactly one of the lists, false if only the pair's totals changed."""
    all_entries = (
        old_stopwords.select("word")
        .distinct()
        .union(new_stopwords.select("word").distinct())
    )
    changed_words = all_entries.groupBy("word").count().filter("count = 1")
    return flag_words(changes, changed_words).selectExpr(
        *changes.columns, "w1_listed OR w2_listed AS direct"
    )
