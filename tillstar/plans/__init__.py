"""tillstar.plans."""
