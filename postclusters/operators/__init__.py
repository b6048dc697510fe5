"""DataFrame operators: threads, features, seeding, k-means and reports."""
