"""Connected components of links inside one task."""

from __future__ import annotations

import numpy as np


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the trees of ``i[k]`` and ``j[k]`` for each k; every ``root`` stays the smallest index of its tree."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root[:] = up
