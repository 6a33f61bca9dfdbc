"""tillstar.streaming."""
