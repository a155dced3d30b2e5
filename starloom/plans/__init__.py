"""Batch jobs. Each takes its zone paths, writes its output and is safe to rerun."""
