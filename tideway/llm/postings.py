"""Union and difference of posting lists (sorted lists of distinct ids).

Both use galloping search (Bentley and Yao, 1976): a run of ids found in only one list is skipped in a
logarithmic number of comparisons, so a short list is cheap to merge however long the others are.
"""

import heapq
from bisect import bisect_left
from collections.abc import Iterable, Sequence


def galloping_search(ids: Sequence[int], target: int, start: int = 0) -> int:
    """Return the first index at or after ``start`` whose id is at least ``target``, using exponential search."""
    end, step = start, 1
    while end < len(ids) and ids[end] < target:
        start, end, step = end + 1, end + step, 2 * step
    return bisect_left(ids, target, start, min(end, len(ids)))


def union(posting_lists: Iterable[Sequence[int]]) -> list[int]:
    """Union ``posting_lists`` by k-way merge, galloping the list with the smallest head up to the next smallest."""
    heap = [
        (ids[0], list_idx, 0, ids) for list_idx, ids in enumerate(posting_lists) if ids
    ]
    heapq.heapify(heap)
    merged: list[int] = []
    while heap:
        head, list_idx, start, ids = heapq.heappop(heap)
        end = galloping_search(ids, heap[0][0], start + 1) if heap else len(ids)
        is_duplicate = bool(merged) and merged[-1] == head
        merged += ids[start + is_duplicate : end]
        if end < len(ids):
            heapq.heappush(heap, (ids[end], list_idx, end, ids))
    return merged


def difference(ids: Sequence[int], excluded: Sequence[int]) -> list[int]:
    """Return the ``ids`` not in ``excluded``, alternating galloping searches between the two lists."""
    result: list[int] = []
    start = excluded_idx = 0
    while start < len(ids) and (
        excluded_idx := galloping_search(excluded, ids[start], excluded_idx)
    ) < len(excluded):
        end = galloping_search(ids, excluded[excluded_idx], start)
        result += ids[start:end]
        start = end + (end < len(ids) and ids[end] == excluded[excluded_idx])
    return [*result, *ids[start:]]
