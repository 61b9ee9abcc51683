"""Benchmark contamination detection: find passages from benchmark items in a corpus."""
