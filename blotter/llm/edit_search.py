"""Find the minimum-cost edits that make conversation roles alternate, using iterative-deepening A* (Korf, 1985).

The role initials of a valid conversation match `(s?(ua)+)?`. A conversation is encoded as a *pattern* with one letter
per row: `s`, `u` or `a` for its role and `x` for any other role, in upper case if its text is truncated, or `-` for a
row that must be deleted. `$` ends the conversation. An *edit script* lists edits by their initials: Delete, Insert,
Keep, Rerole (change the role).

Long conversations are searched segment by segment. A segment's *crossing* is its transition cost matrix: for each pair
of start and end states, the cost of the best edit script and its rank in ASCII order. These matrices are enough to
determine the states at all segment boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise

# Conversation state by last turn: none yet, system, user or assistant.
OPENING, PROMPTED, ASKED, ANSWERED = STATES = range(4)
DOOMED, END = "-", "$"
EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATION_COST = 5
INFINITE_COST = 2**60

_ROLE_TRANSITIONS = {
    (OPENING, "s"): PROMPTED,
    (OPENING, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

TransitionCosts = Sequence[Sequence[Sequence[int]]]


class EditSearch:
    """Search for edits that consume all of `pattern` and end in state `goal`. A pattern with `END` ends in `OPENING`.

    The transposition table holds a lower bound on the remaining cost for each position and state. Each bound starts
    at the heuristic and is raised whenever a search from there fails, so no failure is repeated under the same budget.
    """

    def __init__(self, pattern: str, goal: int = OPENING):
        self.pattern = pattern
        self.table = [[0 if state == goal else INFINITE_COST for state in STATES]]
        for letter, estimate in zip(reversed(pattern), _suffix_lower_bounds(pattern)):
            feasible = {
                state for state in STATES if self.table[-1][state] < INFINITE_COST
            }
            self.table.append(
                [
                    (
                        estimate
                        if _next_states(letter, state) & feasible
                        else INFINITE_COST
                    )
                    for state in STATES
                ]
            )
        self.table.reverse()

    def cheapest(self, start: int = OPENING) -> tuple[int, str]:
        """Return the minimum cost and its first edit script in ASCII order. The cost is `INFINITE_COST` if none exists."""
        while (bound := self.table[0][start]) < INFINITE_COST:
            if (script := self._descend(0, start, bound)) is not None:
                return bound, script
        return INFINITE_COST, ""

    def _descend(self, position: int, state: int, budget: int) -> str | None:
        if position == len(self.pattern):
            return ""
        min_cost = INFINITE_COST
        for edit, cost, consumed, next_state in _moves(self.pattern[position], state):
            bounds = self.table[position + consumed]
            if cost + bounds[next_state] <= budget:
                if (
                    suffix := self._descend(
                        position + consumed, next_state, budget - cost
                    )
                ) is not None:
                    return edit + suffix
            min_cost = min(min_cost, cost + bounds[next_state])
        self.table[position][state] = min_cost
        return None


@lru_cache(maxsize=2**14)
def plan_edits(
    pattern: str, start: int, goal: int
) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Return the cost, the edit script and a `(source row, new role)` pair for each output turn.

    The source row is `None` for an inserted turn, and the new role is `None` for a turn that keeps its role.
    """
    cost, script = EditSearch(pattern, goal).cheapest(start)
    position, state, turns = 0, start, []
    for edit in script:
        _, _, consumed, state = next(
            move for move in _moves(pattern[position], state) if move[0] == edit
        )
        if edit != "D":
            role = "user" if state == ASKED else "assistant"
            turns.append(
                (position if consumed else None, None if edit == "K" else role)
            )
        position += consumed
    return cost, script, turns


@lru_cache(maxsize=2**10)
def crossing_of(pattern: str) -> TransitionCosts:
    """Return a segment's transition cost matrix, where `[start][goal]` is the best edit script's `(cost, rank)`."""
    searches = [EditSearch(pattern, goal) for goal in STATES]
    return [
        _rank_paths([search.cheapest(start) for search in searches]) for start in STATES
    ]


def join_crossings(crossings: Sequence[TransitionCosts]) -> TransitionCosts:
    """Compose the transition cost matrices of consecutive segments into one."""

    def find_best_path(start: int, goal: int) -> tuple[int, list[int]]:
        steps = [
            matrix[a][b]
            for matrix, (a, b) in zip(crossings, border_states(crossings, start, goal))
        ]
        return min(sum(cost for cost, _ in steps), INFINITE_COST), [
            rank for _, rank in steps
        ]

    return [
        _rank_paths([find_best_path(start, goal) for goal in STATES])
        for start in STATES
    ]


def border_states(
    crossings: Sequence[TransitionCosts], start: int, goal: int
) -> list[tuple[int, int]]:
    """Return the start and end state of each consecutive segment on the optimal path from `start` to `goal`."""
    costs_to_go = [{goal: 0}]
    for matrix in reversed(crossings[1:]):
        costs_to_go.append(
            {
                a: min(
                    matrix[a][b][0] + remaining
                    for b, remaining in costs_to_go[-1].items()
                )
                for a in STATES
            }
        )
    states = [start]
    for matrix, next_costs in zip(crossings, reversed(costs_to_go)):
        outgoing = matrix[states[-1]]
        states.append(
            min(
                (outgoing[b][0] + remaining, outgoing[b][1], b)
                for b, remaining in next_costs.items()
            )[-1]
        )
    return list(pairwise(states))


def _rank_paths(paths: Sequence[tuple[int, Sequence]]) -> list[tuple[int, int]]:
    sorted_scripts = sorted(script for _, script in paths)
    return [(cost, sorted_scripts.index(script)) for cost, script in paths]


@cache
def _moves(letter: str, state: int) -> list[tuple[str, int, int, int]]:
    """Return `(edit, cost, rows consumed, next state)` for each edit allowed at `letter`, in ASCII order."""
    expected_state = ANSWERED if state == ASKED else ASKED
    moves = [("I", EDIT_COSTS["I"], 0, expected_state)]
    if letter == END:
        return [("", 0, 1, OPENING)] if state in (OPENING, ANSWERED) else moves
    moves.append(("D", EDIT_COSTS["D"], 1, state))
    if letter != DOOMED:
        penalty = TRUNCATION_COST * letter.isupper()
        state_if_kept = _ROLE_TRANSITIONS.get((state, letter.lower()))
        if state_if_kept is not None:
            moves.append(("K", EDIT_COSTS["K"] + penalty, 1, state_if_kept))
        if state_if_kept != expected_state:
            moves.append(("R", EDIT_COSTS["R"] + penalty, 1, expected_state))
    return sorted(moves)


@cache
def _next_states(letter: str, state: int) -> set[int]:
    """Return the states reachable after `letter`. Inserts before it lead from any state to `ASKED` and `ANSWERED`."""
    return {
        dst
        for src in (state, ASKED, ANSWERED)
        for _, _, consumed, dst in _moves(letter, src)
        if consumed
    }


def _suffix_lower_bounds(pattern: str) -> Iterator[int]:
    """Yield a lower bound on the repair cost of each suffix, shortest first.

    An invalid or truncated row costs at least a deletion. An unknown role costs at least a role change, as does each
    pair in a disjoint set of consecutive valid rows with the same role.
    """
    total, unpaired_role = 0, None
    for letter in reversed(pattern):
        if letter == DOOMED or letter.isupper():
            total += EDIT_COSTS["D"]
        elif letter in ("x", unpaired_role):
            total = total + EDIT_COSTS["R"]
            unpaired_role = None
        else:
            unpaired_role = letter
        yield total
