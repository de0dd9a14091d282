"""Replay operators: event conforming, slicing, ordering, batching, publishing, reports."""
