"""Readers and writers: Parquet tables, JSON Lines, CSV curves, model checkpoints."""
