"""Incremental jobs over arriving feeds: emergency arrivals, visit upserts, roll ingestion."""
