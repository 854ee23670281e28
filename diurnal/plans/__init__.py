"""Batch jobs. Each takes its input and output paths, wires sources to operators, and writes the results."""
