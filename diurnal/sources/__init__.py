"""Readers and writers for raw lines, the live feed, stage files, centroid stores and versioned tables."""
