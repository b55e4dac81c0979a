"""Preparing document collections for language-model training."""
