"""tillstar.operators."""
