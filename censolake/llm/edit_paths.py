"""The cheapest edits that turn a sequence of chat turns into a well-formed conversation.

A conversation is a path through nodes: a turn together with what the kept turns so far ask for next.  Costs are found from
the last turn back.  What remains are arcs that some cheapest path uses, and of those the path with the least audit string is
wanted: nodes are ranked by the next 1, 2, 4 ... edits of their least path, with pointers that double along with them.
All conversations of a batch are solved together.
"""

from __future__ import annotations

import numpy as np

# Kinds of role initials and of faults, as numbers in a turn's code: kind of role + 4 * fault.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
# What the kept turns so far are: none, a system turn alone, up to a user turn, up to an assistant turn.
STATES = 4
# By state: where a kept turn leads by its role (-1: it can't stay as it is), and where a new or renamed turn leads.
KEPT = np.array([[-1, 1, 2, -1], [-1, -1, 2, -1], [-1, -1, -1, 3], [-1, -1, 2, -1]])
ADDED = np.array([2, 2, 3, 2])
# Edits in the order of their letters; 0 is the end of a path.
LETTERS = np.frombuffer(b"\0DIKR", dtype=np.uint8)
END, DELETE, INSERT, KEEP, RENAME = range(5)
DELETE_COST, INSERT_COST, RENAME_COST, TRUNCATED_COST = 3, 2, 2, 1
NEVER = 1 << 40


def _steps(after: np.ndarray, role: np.ndarray, fault: np.ndarray) -> np.ndarray:
    """Costs (turn, state, edit) of all edits, given the costs (turn, state) from the next turn on; insertions come last."""
    cost = np.full((len(role), STATES, len(LETTERS)), NEVER)
    cost[:, :, DELETE] = DELETE_COST + after
    stays = np.where(fault < DUPLICATE, TRUNCATED_COST * (fault == TRUNCATED), NEVER)[:, None]
    to = KEPT[:, role].T
    cost[:, :, KEEP] = np.where(to >= 0, np.take_along_axis(after, to, 1), NEVER) + stays
    cost[:, :, RENAME] = after[:, ADDED] + RENAME_COST + stays
    least = cost.min(axis=2)
    for _ in range(2):  # no cheapest path adds more than two turns in one place
        cost[:, :, INSERT] = INSERT_COST + least[:, ADDED]
        least = cost.min(axis=2)
    return cost


def _arcs(role: np.ndarray, fault: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every node the cost to the end, and the first letter and the next node of its least cheapest path.

    ``starts`` are the offsets of each conversation's turns.  Node ``STATES * (turn + conversation) + state`` stands before a turn,
    the last ones of each conversation behind all turns.  An edit leads from a node to one other node only, so equal audits are
    equal paths, and of a node's cheapest arcs the one with the least letter starts its least path.
    """
    turns, conversations = len(role), len(starts) - 1
    cost = np.zeros((turns + conversations, STATES), dtype=np.int64)
    letter = np.zeros_like(cost)
    target = np.arange(cost.size).reshape(cost.shape)
    ends = starts[1:] + np.arange(conversations)
    cost[ends] = [0, 2 * INSERT_COST, INSERT_COST, 0]
    letter[ends] = [END, INSERT, INSERT, END]
    target[ends] = ends[:, None] * STATES + [0, 2, 3, 3]
    length = np.diff(starts)
    longest_first = np.argsort(-length, kind="stable")
    for back in range(1, int(length.max(initial=0)) + 1):
        active = longest_first[:np.searchsorted(-length[longest_first], -back, side="right")]
        node, turn = ends[active] - back, starts[1:][active] - back
        steps = _steps(cost[node + 1], role[turn], fault[turn])
        cost[node], letter[node] = steps.min(axis=2), steps.argmin(axis=2)
        to = np.where(letter[node] == KEEP, KEPT[:, role[turn]].T, np.where(letter[node] == DELETE, np.arange(STATES), ADDED))
        target[node] = (node[:, None] + (letter[node] != INSERT)) * STATES + to
    return cost.ravel(), letter.ravel(), target.ravel()


def least_audits(role: np.ndarray, fault: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost per conversation, the edits of all conversations one after the other, and the offsets of each one's edits."""
    cost, letter, pointer = _arcs(role, fault, starts)
    first = (starts[:-1] + np.arange(len(starts) - 1)) * STATES
    rank, jump, length, levels = letter, pointer, (letter != END).astype(np.int64), 0
    while (letter[jump] != END).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        length, jump, levels = length + length[jump], jump[jump], levels + 1

    # Conversations of one rank have one audit, which is spelled once: place p of it lies behind the jumps that add up to p.
    _, chosen, same = np.unique(rank[first], return_index=True, return_inverse=True)
    sizes = length[first[chosen]]
    begins = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(begins, sizes)
    at, jump = np.repeat(first[chosen], sizes), pointer
    for level in range(levels + 1):
        moving = place >> level & 1 == 1
        at[moving] = jump[at[moving]]
        jump = jump[jump]
    offsets = np.concatenate(([0], np.cumsum(sizes[same])))
    spelled = letter[at][np.arange(offsets[-1]) + np.repeat(begins[same] - offsets[:-1], sizes[same])]
    return cost[first], spelled, offsets
