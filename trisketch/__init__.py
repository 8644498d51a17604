"""trisketch: triangle counting on edge tables and frequency statistics on
integer streams, built on Spark DataFrames and Structured Streaming.

Graph side: exact triangle counts, triangle listing, per-vertex and per-edge
triangle counts, clustering, and the faster colour-based and edge-partition
estimates.  Stream side: exact frequencies, range counts, top-K, the second
frequency moment, and a mergeable Count Sketch that estimates frequencies and
that moment in bounded space.
"""

__version__ = "0.1.0"
