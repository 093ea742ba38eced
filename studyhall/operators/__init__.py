"""Reusable DataFrame operators: site-scoped joins, ranking, ordered lists, SCD2 history."""
