"""Reusable DataFrame operators: cohort and tag views, ranking, dedup, graph and sketch jobs."""
