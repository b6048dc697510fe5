"""Question-and-answer post clustering on Spark.

Loads postings from dump lines or a typed table, scores each question by its
best answer, turns language-tagged questions into integer points and
clusters them with a deterministic integer k-means, then reports the
clusters, compares many cluster counts and chooses among them.
"""

from postclusters.config import ClusterConfig

__all__ = ["ClusterConfig"]
