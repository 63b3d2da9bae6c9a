"""Count byte-pair encoding (BPE) merges without producing token ids."""

import heapq


def parse_merge_ranks(tokenizer_json: dict) -> dict[tuple[str, str], int]:
    """Return the rank of each merge pair in a tokenizer's JSON definition. Lower ranks merge first."""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in tokenizer_json["model"]["merges"]
    )
    return {tuple(pair): rank for rank, pair in enumerate(pairs)}


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``word``, in O(n log n).

    The symbols form a doubly linked list, and a heap holds the adjacent pairs by rank, leftmost first.
    A popped pair is stale if either of its symbols has been merged since it was pushed.
    """
    # The empty string is a sentinel that never merges. It follows the last symbol and, as index -1, precedes the first.
    symbols = [*word, ""]
    prev_index = list(range(-1, len(word)))
    next_index = list(range(1, len(word) + 1))
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], ""
        next_index[left] = next_index[right]
        prev_index[next_index[right]] = left
        n_merges += 1
        for first, second in (prev_index[left], left), (left, next_index[left]):
            if (rank := ranks.get((symbols[first], symbols[second]))) is not None:
                heapq.heappush(heap, (rank, first))
    return n_merges
