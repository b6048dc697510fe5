"""Parameters of the clustering job, in one frozen object.

Every job takes a :class:`ClusterConfig`; the defaults reproduce the
classic question-clustering run (15 languages, 45 centroids per language,
stop when the summed squared centroid shift falls below 20, at most 120
passes).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# The language list, in index order: a question's language index is its
# position here, and its point's x coordinate is that index times the spread.
DEFAULT_LANGUAGES: tuple[str, ...] = (
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
)

# Candidate centroid counts per language compared by the K sweep.
DEFAULT_K_VALUES: tuple[int, ...] = (25, 30, 35, 40, 45, 50, 55)


@dataclass(frozen=True)
class ClusterConfig:
    """Clustering parameters.

    ``k`` counts centroids *per language*: K = 45 over 15 languages is a
    model of 675 centroids.
    """

    languages: tuple[str, ...] = DEFAULT_LANGUAGES
    lang_spread: int = 50_000
    k: int = 45
    eta: float = 20.0
    max_iterations: int = 120
    k_values: tuple[int, ...] = DEFAULT_K_VALUES
    elbow_ratio: float = 0.1
    seed: int = 0
    expected_vectors: int | None = None
    require_all_languages: bool = False

    def __post_init__(self) -> None:
        if self.lang_spread <= 0:
            raise ValueError("lang_spread must be above 0")
        if self.k < 1:
            raise ValueError("k must be at least 1")
        if self.max_iterations < 1:
            raise ValueError("max_iterations must be at least 1")
        if len(set(self.languages)) != len(self.languages):
            raise ValueError("languages must be distinct")

    def with_(self, **changes) -> "ClusterConfig":
        """A copy with some parameters changed."""
        return replace(self, **changes)

    def report_cap(self, k: int) -> int:
        """Pass cap of the report sweep and the refit, which count passes from K."""
        return max(1, self.max_iterations + 1 - k)
