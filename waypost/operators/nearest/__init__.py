"""Nearest-neighbour join of points to sites that is exact at any distance and avoids a cross join.

The number of sites determines which of three strategies is used. All return the same rows:

- ``short_list``: a grid of candidate sites is broadcast, and the JVM compares the few candidates in a point's cell.
- ``broadcast_tree``: a k-d tree is broadcast and searched in Arrow batches.
- ``tiled``: sites and distinct point positions are shuffled into tiles of bounded size.
"""

from waypost.operators.nearest.index import SiteIndex, index_sites
from waypost.operators.nearest.kdtree import Search

__all__ = ["Search", "SiteIndex", "index_sites"]
