"""Readers for edge tables, edge-list text, item streams and sketch deltas."""
