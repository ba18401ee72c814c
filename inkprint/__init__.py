"""Detect machine-generated Arabic text with Spark, in batch and streaming modes."""

__version__ = "0.1.0"
