"""Pure Python reference implementations of computations that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import regex


def tokenize(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+|[^\t-\r ]", text)


def extract_bigrams(text: str) -> list[tuple[str, str]]:
    return list(pairwise(tokenize(text)))


def compute_npmi(counts: dict[tuple, int]) -> dict[tuple, float]:
    """Return the NPMI of every pair for which it is defined, without pruning."""
    w1_counts = Counter()
    w2_counts = Counter()
    n = sum(counts.values())
    for (w1, w2), count in counts.items():
        w1_counts[w1] += count
        w2_counts[w2] += count
    return {
        (w1, w2): math.log(count * n / (w1_counts[w1] * w2_counts[w2]))
        / math.log(n / count)
        for (w1, w2), count in counts.items()
        if 0 < count < n
    }


def compute_g_squared(c12: int, n: int, c1: int, c2: int) -> float:
    cells = [
        (c12, c1, c2),
        (c1 - c12, c1, n - c2),
        (c2 - c12, n - c1, c2),
        (n - c1 - c2 + c12, n - c1, n - c2),
    ]
    return 2 * sum(
        observed * math.log(observed * n / (row_total * col_total))
        for observed, row_total, col_total in cells
        if observed
    )


def find_significant_pairs(scores: Iterable[tuple], fdr: float = 0.01) -> list[tuple]:
    """Return positively associated pairs that pass a G-test with per-decade Benjamini-Hochberg correction.

    Takes (decade, w1, w2, c12, n, c1, c2, npmi) rows and returns (decade, w1, w2, c12, npmi, g2) rows.
    """
    tests_by_decade = defaultdict(list)
    for decade, w1, w2, c12, n, c1, c2, npmi in scores:
        g2 = compute_g_squared(c12, n, c1, c2)
        tests_by_decade[decade].append(
            (math.erfc(math.sqrt(max(g2, 0) / 2)), (decade, w1, w2, c12, npmi, g2))
        )
    significant = []
    for tests in tests_by_decade.values():
        passing = [
            p
            for rank, (p, _) in enumerate(sorted(tests), 1)
            if p <= fdr * rank / len(tests)
        ]
        significant += [
            row for p, row in tests if passing and p <= passing[-1] and row[4] > 0
        ]
    return significant


def compute_page_rank(scores: Iterable[tuple], steps: int = 20) -> list[tuple]:
    """Run weighted PageRank on (decade, w1, w2, npmi) rows and return (decade, word, centrality) rows."""
    edges_by_decade = defaultdict(list)
    for decade, w1, w2, npmi in scores:
        if npmi > 0:
            edges_by_decade[decade].append((w1, w2, npmi))
    result = []
    for decade, edges in edges_by_decade.items():
        words = {word for edge in edges for word in edge[:2]}
        out_weights = Counter()
        for w1, _, weight in edges:
            out_weights[w1] += weight
        ranks = dict.fromkeys(words, 1 / len(words))
        for _ in range(steps):
            contributions = dict.fromkeys(
                words,
                sum(ranks[word] for word in words - set(out_weights)) / len(words),
            )
            for w1, w2, weight in edges:
                contributions[w2] += ranks[w1] * weight / out_weights[w1]
            ranks = {
                word: 0.15 / len(words) + 0.85 * total
                for word, total in contributions.items()
            }
        result += [(decade, word, rank) for word, rank in ranks.items()]
    return result


def learn_phrases(
    texts: Iterable[str], stop_words: set[str], passes: int = 3
) -> list[tuple]:
    """Iteratively merge high-NPMI pairs in the page texts and return (phrase, n_words, occurrences) rows."""

    def is_eligible(token: str) -> bool:
        return " " in token or (
            token.isascii() and token.isalpha() and token not in stop_words
        )

    pages = [tokenize(text) for text in texts]
    for _ in range(passes):
        counts = Counter(
            pair
            for page in pages
            for pair in pairwise(page)
            if all(map(is_eligible, pair))
        )
        pairs_to_merge = {
            pair
            for pair, score in compute_npmi(counts).items()
            if counts[pair] >= 5 and score >= 0.5 - 1e-12
        }
        for page in pages:
            i = 0
            while i < len(page):
                if tuple(page[i : i + 2]) in pairs_to_merge:
                    page[i : i + 2] = [" ".join(page[i : i + 2])]
                i += 1
    phrases = Counter(token for page in pages for token in page if " " in token)
    return sorted(
        (phrase, len(phrase.split(" ")), count) for phrase, count in phrases.items()
    )


def find_interchangeable_words(
    pairs: Iterable[tuple], min_jaccard: float = 0.5
) -> list[tuple]:
    """Compare successor sets built from (w1, w2) rows and return (word_a, word_b, n_shared, jaccard) rows."""
    successors = defaultdict(set)
    for w1, w2 in pairs:
        successors[w1].add(w2)
    eligible = sorted(
        (word, next_words)
        for word, next_words in successors.items()
        if len(next_words) >= 5
    )
    overlaps = (
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
    )
    return [overlap for overlap in overlaps if overlap[3] >= min_jaccard]


def find_similar_words(collocations: Iterable[tuple], k: int = 5) -> list[tuple]:
    """Return each word's top-k neighbours per decade by cosine similarity.

    Takes (decade, w1, w2, npmi) rows and returns (decade, word, rank, neighbour, n_shared, cosine) rows.
    """
    vectors = defaultdict(dict)
    for decade, w1, w2, npmi in collocations:
        if npmi > 0:
            vectors[decade, w1]["right", w2] = vectors[decade, w2]["left", w1] = npmi
    vectors = {key: vector for key, vector in vectors.items() if len(vector) >= 3}
    result = []
    for (decade, word), vector in vectors.items():
        neighbours = []
        for (other_decade, other_word), other_vector in vectors.items():
            shared = vector.keys() & other_vector.keys()
            if other_decade == decade and other_word != word and len(shared) >= 2:
                dot = sum(vector[context] * other_vector[context] for context in shared)
                neighbours.append(
                    (
                        other_word,
                        len(shared),
                        dot
                        / math.hypot(*vector.values())
                        / math.hypot(*other_vector.values()),
                    )
                )
        neighbours.sort(key=lambda match: (-round(match[2], 9), match[0]))
        result += [
            (decade, word, rank, *match) for rank, match in enumerate(neighbours[:k], 1)
        ]
    return result


def segment_language_eras(
    counts: list[tuple], selected: list[tuple], n_eras: int = 6, k: int = 10
) -> list[tuple]:
    """Segment the decades into eras by exhaustive search and return each era's top-k distinctive pairs.

    `counts` holds (decade, w1, w2, c12) rows and `selected` holds (decade, w1, w2) rows.
    """
    counts = [row for row in counts if row[3]]
    decades = sorted({row[0] for row in counts})
    pair_index = {pair: col for col, pair in enumerate({row[1:3] for row in counts})}
    p = np.zeros((len(decades), len(pair_index)))
    for decade, w1, w2, c12 in counts:
        p[decades.index(decade), pair_index[w1, w2]] = c12
    p /= p.sum(axis=1, keepdims=True)

    def compute_kl_loss(era_probs: np.ndarray) -> float:
        rows, cols = era_probs.nonzero()
        return float(
            era_probs[rows, cols]
            @ np.log(era_probs[rows, cols] / era_probs.mean(axis=0)[cols])
        )

    losses = {
        span: compute_kl_loss(p[slice(*span)])
        for span in combinations(range(len(p) + 1), 2)
    }
    segmentations = [
        (0, *breakpoints, len(p))
        for breakpoints in combinations(range(1, len(p)), min(n_eras, len(p)) - 1)
    ]
    total_losses = np.array(
        [sum(map(losses.get, pairwise(segmentation))) for segmentation in segmentations]
    )
    result, global_mean = [], p.mean(axis=0)
    for era, (start, end) in enumerate(
        pairwise(segmentations[np.argmax(total_losses <= total_losses.min() + 1e-6)]), 1
    ):
        era_mean = p[start:end].mean(axis=0)
        era_pairs = {
            row[1:]: pair_index[row[1:]]
            for row in selected
            if row[0] in decades[start:end]
        }
        weights = {
            pair: era_mean[i] * math.log(era_mean[i] / global_mean[i])
            for pair, i in era_pairs.items()
            if era_mean[i] > global_mean[i]
        }
        top_pairs = enumerate(
            sorted(weights, key=lambda pair: (-round(weights[pair], 9), pair))[:k], 1
        )
        result += [
            (era, decades[start], decades[end - 1], rank, *pair, weights[pair])
            for rank, pair in top_pairs
        ]
    return result
