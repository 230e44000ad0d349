"""Suffix automata of sequences of whole numbers."""

from __future__ import annotations


def suffix_automaton(codes: list[int]) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """The moves, suffix link and length of each state, and the state of each prefix; state 0 is the empty sequence.

    The stretches of the sequence are the paths from state 0. A state stands for all that end at the same places; its length
    is that of the longest, and its link leads to the next shorter ones.
    """
    moves, link, length, ends, last = [{}], [-1], [0], [], 0
    for code in codes:
        state, at = len(link), last
        link.append(0)
        length.append(length[last] + 1)
        moves.append({})
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            old = moves[at][code]
            if length[old] == length[at] + 1:
                link[state] = old
            else:
                copy = len(link)
                link.append(link[old])
                length.append(length[at] + 1)
                moves.append(dict(moves[old]))
                link[old] = link[state] = copy
                while at >= 0 and moves[at].get(code) == old:
                    moves[at][code] = copy
                    at = link[at]
        ends.append(state)
        last = state
    return moves, link, length, ends
