"""Distributed building blocks: checked broadcasts, rankings, running counts, period windows, statistics."""
