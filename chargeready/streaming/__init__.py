"""Structured Streaming versions of register merging, city scoring and feasibility."""
