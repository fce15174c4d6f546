"""Serving queries, jobs, and the queries over a folder of input tables."""
