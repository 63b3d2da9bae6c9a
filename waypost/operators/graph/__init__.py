"""Directed-graph operators, implemented as iterative joins against an edge table."""
