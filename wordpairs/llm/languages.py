"""Unsupervised language identification based on a corpus's common words.

Texts are clustered with spherical k-means. Whether a cluster counts as a language depends on how distinct its texts
are, never on its share of the corpus, since most languages in a web corpus are rare.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_PROFILE_SIZE = 512
_SEED_TRIALS = 16
# The standard deviation of the cosine similarity between unrelated profiles.
_CHANCE_SIMILARITY = _PROFILE_SIZE**-0.5
# Texts below this similarity to every centroid, such as very short texts or noise, are assigned no language.
_MIN_SIMILARITY = 4 * _CHANCE_SIMILARITY
# A cluster is redundant if its texts' similarity to other clusters exceeds this fraction of their similarity to it.
_SAME_LANGUAGE_THRESHOLD = 0.8


def _build_profiles(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Return each text's hashed word counts, mean-centred and L2-normalized."""
    profiles = np.zeros((len(texts), _PROFILE_SIZE), np.float32)
    for profile, buckets in zip(profiles, texts, strict=True):
        profile += np.bincount(
            buckets[:, 0] & _PROFILE_SIZE - 1, minlength=_PROFILE_SIZE
        )
    profiles -= profiles.mean(axis=1, keepdims=True)
    return _l2_normalize(profiles)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Languages:
    """The centroid of each language, largest cluster first. Texts are passed as their `word_buckets`."""

    centres: np.ndarray

    @classmethod
    def of_groups(cls, sums: np.ndarray, sizes: np.ndarray) -> "Languages":
        """Build an instance from the profile sums and cluster sizes returned by `cluster_by_language`."""
        return cls(
            _l2_normalize(sums.reshape(-1, _PROFILE_SIZE))[
                np.argsort(-sizes, kind="stable")
            ]
        )

    def __len__(self) -> int:
        return len(self.centres) + 1

    def of(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return each text's 1-based language id, or 0 if no language matches (e.g. for an empty text)."""
        return np.insert(
            _build_profiles(texts) @ self.centres.T, 0, _MIN_SIMILARITY, axis=1
        ).argmax(axis=1)


def _select_seeds(profiles: np.ndarray, n_seeds: int) -> np.ndarray:
    """Run greedy k-means++: repeatedly sample candidates by squared distance to the nearest seed and add the best."""
    rng = np.random.default_rng(0)
    seeds = []
    sq_distances = np.ones(len(profiles))
    while len(seeds) < n_seeds and sq_distances.max() > 1e-9:
        candidates = rng.choice(
            len(profiles), _SEED_TRIALS, p=sq_distances / sq_distances.sum()
        )
        new_sq_distances = np.minimum(
            sq_distances, (1 - profiles[candidates] @ profiles.T) ** 2
        )
        best = new_sq_distances.sum(axis=1).argmin()
        seeds.append(candidates[best])
        sq_distances = new_sq_distances[best]
    return profiles[seeds]


def _redundancy(
    profiles: np.ndarray, labels: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return, per cluster, its texts' best similarity to other clusters over their leave-one-out similarity to it."""
    dots = profiles @ sums.T
    norms = np.linalg.norm(sums, axis=1)
    rows = np.arange(len(labels))
    intra_dots = dots[rows, labels]
    intra_similarity = (intra_dots - 1) / np.sqrt(
        np.maximum(norms[labels] ** 2 - 2 * intra_dots + 1, 0.01)
    )
    dots[rows, labels] = 0
    # Add the chance similarity to an unrelated cluster so that a few outliers do not count as a language.
    inter_similarity = (dots / norms).max(axis=1) + _CHANCE_SIMILARITY
    return np.bincount(labels, inter_similarity) / np.maximum(
        np.bincount(labels, intra_similarity), 1e-9
    )


def discover_languages(texts: Sequence[np.ndarray], max_languages: int) -> Languages:
    """Discover the languages in an in-memory collection of texts."""
    return Languages.of_groups(*cluster_by_language(texts, max_languages))


def merge_groups(
    sums: np.ndarray, sizes: np.ndarray, max_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine the `cluster_by_language` results of several blocks.

    Merge the two most similar clusters until all are distinct and at most `max_languages` remain.
    """
    sums = sums.reshape(-1, _PROFILE_SIZE).copy()
    sizes = sizes.copy()
    while len(sizes) > 1:
        similarity = _l2_normalize(sums) @ _l2_normalize(sums).T
        np.fill_diagonal(similarity, -np.inf)
        if similarity.max() <= _SAME_LANGUAGE_THRESHOLD and len(sizes) <= max_languages:
            break
        target, source = divmod(similarity.argmax(), len(sizes))
        sums[target] += sums[source]
        sizes[target] += sizes[source]
        sums = np.delete(sums, source, axis=0)
        sizes = np.delete(sizes, source)
    return sums, sizes


def cluster_by_language(
    texts: Sequence[np.ndarray], max_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster texts by language and return each cluster's profile sum and size.

    Start from `max_languages` clusters and drop the most redundant one until each is a distinct language.
    Duplicate texts count once, and texts without words are ignored.
    """
    profiles = _build_profiles(
        list({buckets[:, 0].tobytes(): buckets for buckets in texts}.values())
    )
    if not len(profiles := profiles[profiles.any(axis=1)]):
        return profiles, np.zeros(0, np.int64)
    centroids = _select_seeds(profiles, max_languages)
    score = -np.inf
    while True:
        similarity = profiles @ centroids.T
        is_assigned = similarity.max(axis=1) > _MIN_SIMILARITY
        _, labels, sizes = np.unique(
            similarity[is_assigned].argmax(axis=1),
            return_inverse=True,
            return_counts=True,
        )
        sums = (labels == np.arange(len(sizes))[:, None]).astype(np.float32) @ profiles[
            is_assigned
        ]
        redundancy = _redundancy(profiles[is_assigned], labels, sums)
        centroids = _l2_normalize(sums)
        prev_score = score
        score = similarity.max(axis=1, initial=_MIN_SIMILARITY).mean()
        if len(centroids) > 1 and redundancy.max() > _SAME_LANGUAGE_THRESHOLD:
            centroids = np.delete(centroids, redundancy.argmax(), axis=0)
            score = -np.inf
        elif score - prev_score < 1e-5:
            return sums, sizes
