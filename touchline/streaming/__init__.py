"""Structured Streaming jobs: keeping the match table and standings current
from the change feed, counting feed arrivals per day, and ingesting match
files as they land."""
