"""Structured Streaming jobs: file ingest, keyed upserts and streaming marts."""
