"""Linear-time suffix sorting by grouping."""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """The starts of all suffixes in ascending order, an end counting as smaller than any symbol.

    First, suffixes are grouped by their longest Lyndon prefix. Groups are visited from the highest down. Each
    member points to the nearest earlier suffix of a lower group, whose prefix grows by the member's own, and
    suffixes whose prefix grew move to a new group right above their old one. Then the groups are filled in
    ascending order: once a suffix has its place, those whose prefix ends where it starts get the next
    places in their groups.
    """
    n = len(symbols)
    kinds = {x: k for k, x in enumerate(sorted(set(symbols)))}
    group = [kinds[x] for x in symbols]
    members: list[list[int]] = [[] for _ in kinds]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = list(range(-1, len(kinds) - 1)), list(range(1, len(kinds) + 1))
    length, previous, higher = [1] * n, [-1] * n, [False] * n
    visited = []
    current = len(kinds) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        own.sort()
        children: dict[int, int] = {}
        for i in own:
            higher[i] = True
            j = i - 1
            while j >= 0 and higher[j]:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                children[j] = children.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for parent, times in children.items():
            moves.setdefault((times, group[parent]), []).append(parent)
            length[parent] += times * length[own[0]]
        # The more repetitions follow a prefix, the higher its new group.
        for times, old in sorted(moves, reverse=True):
            new, up = len(members), above[old]
            members.append(moves[times, old])
            below.append(old)
            above.append(up)
            above[old] = new
            below[up] = new
            for i in members[new]:
                group[i] = new
        if own:
            visited.append((current, len(own)))
        current = below[current]

    place, at = [0] * len(members), 0
    for g, size in reversed(visited):
        place[g] = at
        at += size
    order = [0] * n
    for rank in range(-1, n):
        start = n if rank < 0 else order[rank]
        i = start - 1
        while i >= 0 and i + length[i] == start:
            order[place[group[i]]] = i
            place[group[i]] += 1
            i = previous[i]
    return order
