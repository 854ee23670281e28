"""Exact similarity search over stations within a month, without an all-pairs comparison.

`cells` partitions each month's profiles into small regions and replicates every profile to nearby regions.
`tiles` runs the computation within one bounded-size tile. `search` and `density` are the operators built on both.
"""
