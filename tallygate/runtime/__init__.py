"""Spark runtime utilities for the jobs: sessions, scratch storage and concurrency."""
