"""Domain plans: each query is a DataFrame function plus a job that reads its tables."""
