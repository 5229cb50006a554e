"""Structured Streaming jobs: stage arrivals and continuous staging loads."""
