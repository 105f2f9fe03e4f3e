"""Graphs of keywords and articles, built and traversed with joins and aggregates."""
