"""Suffix arrays built from groups of suffixes that share their Lyndon prefix."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes in lexicographic order.

    Suffixes are first grouped by their Lyndon prefix: groups are taken from the highest
    down, and those positions that a group's members point back to (the nearest earlier
    suffix of a lower group) leave their own group for a new one right above it, by how
    many members point to them. Groups are intervals of the array, named by their start.
    Going through the array once then puts each group's members in order, by the suffix
    that follows their prefix.
    """
    n = len(text) + 1  # an end mark lower than any byte
    group, place, slots, size, before = [0] * n, [0] * n, [n - 1] * n, [0] * (n + 1), [-1] * n
    starts, total = [0] * 256, 1
    for c in range(256):
        starts[c], total = total, total + text.count(c)
    size[0], free = 1, starts.copy()
    for i, c in enumerate(text):
        at = free[c]
        free[c] = at + 1
        slots[at], place[i], group[i] = i, at, starts[c]
        size[starts[c]] += 1

    end = n
    while end > 1:
        start = group[slots[end - 1]]
        members = slots[start:end]
        end = start
        if len(members) > 1:
            members.sort()
        pointed: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if not pointed:
            continue
        if len(pointed) == len(members):
            levels = [list(pointed)]
        else:
            by_count: dict[int, list[int]] = {}
            for j, k in pointed.items():
                by_count.setdefault(k, []).append(j)
            levels = [by_count[k] for k in sorted(by_count, reverse=True)]
        for level in levels:
            moved: dict[int, int] = {}
            for j in level:  # to the end of the group's interval
                own = group[j]
                k = moved[own] = moved.get(own, 0) + 1
                to, at = own + size[own] - k, place[j]
                other = slots[to]
                slots[at], place[other], slots[to], place[j] = other, at, j, to
            for own, k in moved.items():
                if k < size[own]:
                    size[own] -= k
                    new = own + size[own]
                    size[new] = k
                    for at in range(new, new + k):
                        group[slots[at]] = new

    free, done, out = list(range(n)), bytearray(n), [n - 1] * n
    done[n - 1] = 1
    for at in range(n):
        j = out[at] - 1
        while j >= 0 and not done[j]:
            own = group[j]
            out[free[own]] = j
            free[own] += 1
            done[j] = 1
            j = before[j]
    return out[1:]
