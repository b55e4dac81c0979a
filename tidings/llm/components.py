"""What block comparisons report about the links they find."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def summarise_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> pa.Table:
    """What a block comparison reports: ``(id, root, links)`` for each linked row.

    ``linked[i, j]`` tells whether rows ``left[i]`` and ``right[j]`` of a group
    are linked; both index the same rows if one block is compared with itself.
    ``links`` counts the copies of each partner, ``root`` is the smallest id
    that a row reaches inside the group.
    """
    one_block = len(left) == len(right) and (left == right).all()
    if one_block:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(ids), np.int64)
    links[left] += linked @ copies[right]
    if not one_block:
        links[right] += linked.T @ copies[left]
    root, far, before = ids.copy(), np.iinfo(np.int64).max, None
    while linked.any() and (before is None or (root != before).any()):
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(linked, root[right][None, :], far).min(1))
        root[right] = np.minimum(root[right], np.where(linked, root[left][:, None], far).min(0))
    some = links > 0
    return pa.table({"id": ids[some], "root": root[some], "links": links[some]})
