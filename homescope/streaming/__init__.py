"""Structured Streaming jobs over arriving requests and per-tree predictions."""
