"""Reference implementation of conversation repair, used to verify the edit search."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
WHITE_SPACE = " \t\n\x0b\x0c\r"

Row = tuple[int | None, str | None, str | None]
Repair = tuple[int, str, tuple[tuple[str, str], ...]]


def annotate_faults(rows: Sequence[Row]) -> list[tuple[str, str, str | None]]:
    """Return `(role, text, fault)` for each row, in turn order."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    annotated, seen = [], set()
    for _, _, role, text in sorted_rows:
        last_char = text.rstrip(WHITE_SPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        annotated.append(
            (
                role,
                text,
                next((fault for fault, detected in checks.items() if detected), None),
            )
        )
        seen.add((role, text))
    return annotated


def find_best_repair(rows: Sequence[Row], exhaustive: bool = False) -> Repair:
    """Return the cheapest `(cost, audit, messages)`. Unless `exhaustive`, prune to the best prefix per last role."""
    repairs = _expand_with_inserts([(0, "", ())])
    for row in annotate_faults(rows):
        repairs = [
            edited
            for repair in repairs
            for edited in _generate_edits(repair, *row)
            if _is_valid_prefix(edited)
        ]
        if not exhaustive:
            repairs = list(
                {
                    _role_initials(repair)[-1:]: repair
                    for repair in sorted(repairs, reverse=True)
                }.values()
            )
        repairs = _expand_with_inserts(repairs)
    return min(
        repair
        for repair in repairs
        if VALID_ROLE_PATTERN.fullmatch(_role_initials(repair))
    )


def expected_report_row(conv_id: object, rows: Sequence[Row]) -> tuple:
    """Return the expected repair report row for one conversation."""
    annotated = annotate_faults(rows)
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, messages = find_best_repair(rows)
    return (
        conv_id,
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(
            sum(row[2] == fault for row in annotated)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(annotated)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest(),
    )


def _generate_edits(
    repair: Repair, role: str, text: str, fault: str | None
) -> Iterator[Repair]:
    cost, audit, messages = repair
    yield cost + 2, audit + "D", messages
    if fault in (None, "truncated"):
        cost += 5 if fault else 0
        yield cost, audit + "K", (*messages, (role, text))
        yield from (
            (cost + 1, audit + "R", (*messages, (new_role, text)))
            for new_role in ("user", "assistant")
        )


def _expand_with_inserts(repairs: list[Repair]) -> list[Repair]:
    frontier = repairs
    for _ in range(2):
        candidates = (
            (c + 5, a + "I", (*m, (role, "")))
            for c, a, m in frontier
            for role in ("user", "assistant")
        )
        frontier = list(filter(_is_valid_prefix, candidates))
        repairs = repairs + frontier
    return repairs


def _is_valid_prefix(repair: Repair) -> bool:
    return any(
        VALID_ROLE_PATTERN.fullmatch(_role_initials(repair) + suffix)
        for suffix in ("", "a", "ua")
    )


def _role_initials(repair: Repair) -> str:
    return "".join(role[:1] or "?" for role, _ in repair[2])
