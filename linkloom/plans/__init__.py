"""Query plan utilities for skew handling and fault tolerance in joins, windows and iterative jobs."""
