"""Distributed building blocks: dense keys, deduplication, lookups, rankings, checks."""
