"""An exact Jaccard self-join of word shingles by vertical partitioning (after Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics", 2017).

`order` sorts all shingles of the corpus from rare to common and cuts that order into fragments, and with it every set
into segments. `candidates` says which pairs can be similar. `join` counts their overlap in each fragment separately
and sums it per pair. `components` turns the links into groups.
"""
