"""tillstar.sources."""
