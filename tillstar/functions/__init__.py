"""tillstar.functions."""
