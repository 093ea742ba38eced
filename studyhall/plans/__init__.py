"""Warehouse jobs: member and quiz builders, reports, answer analytics and pipelines."""
