"""Pure-Python reference implementation that repairs one conversation at a time, used as a test oracle."""

import hashlib
import re
from functools import cache
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    def detect_fault(pos: int, role: str, text: str) -> str | None:
        if not text.strip(WHITESPACE):
            return "blank"
        if (role, text) in turns[:pos]:
            return "duplicate"
        return None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"

    return [detect_fault(pos, *turn) for pos, turn in enumerate(turns)]


def _candidate_edits(turns: list[tuple], faults: list, pos: int):
    """Yield (cost, edit code, emitted turns, next position) for each candidate edit at `pos`."""
    for role in ("user", "assistant"):
        yield 3, "I", ((role, ""),), pos
    if pos < len(turns):
        yield 4, "D", (), pos + 1
        if faults[pos] in (None, "truncated"):
            penalty = 3 if faults[pos] else 0
            yield penalty, "K", (turns[pos],), pos + 1
            for role in ("user", "assistant"):
                yield 3 + penalty, "R", ((role, turns[pos][1]),), pos + 1


def by_trying_everything(turns: list[tuple]) -> tuple:
    """Return the optimal (cost, audit, repaired turns) by brute force, bounded by the cost of deleting all turns."""
    faults = find_turn_faults(turns)

    def enumerate_repairs(pos: int, cost: int, audit: str, repaired: tuple):
        if pos == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(
            "".join(role[:1] or "?" for role, _ in repaired)
        ):
            yield cost, audit, repaired
        for edit_cost, code, emitted, next_pos in _candidate_edits(turns, faults, pos):
            if cost + edit_cost <= 4 * len(turns):
                yield from enumerate_repairs(
                    next_pos, cost + edit_cost, audit + code, repaired + emitted
                )

    return min(enumerate_repairs(0, 0, "", ()))


def by_comparing_whole_audits(turns: list[tuple]) -> tuple:
    """Return the optimal (cost, audit, repaired turns) by dynamic programming, for a conversation of any length."""
    faults = find_turn_faults(turns)

    @cache
    def solve(pos: int, state: str, num_inserts: int) -> tuple:
        candidates = (
            [(0, "", ())] if pos == len(turns) and state in "^a" else [(10**9, "", ())]
        )
        for edit_cost, code, emitted, next_pos in _candidate_edits(turns, faults, pos):
            next_state = emitted[0][0][:1] if emitted else state
            if (
                not emitted or state + next_state in ("^s", "^u", "su", "ua", "au")
            ) and (code != "I" or num_inserts < 3):
                cost, audit, repaired = solve(
                    next_pos, next_state, num_inserts + 1 if code == "I" else 0
                )
                candidates.append((edit_cost + cost, code + audit, emitted + repaired))
        return min(candidates)

    for pos in reversed(range(len(turns))):
        solve(pos, "^", 0)
    return solve(0, "^", 0)


def reference_summary(rows: list[tuple], repair_fn=by_comparing_whole_audits) -> tuple:
    """Compute the expected repair summary for one conversation from its (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_number, turn, *_ in rows if has_number}
    turns = [row[2:] for row in rows]
    cost, audit, repaired = repair_fn(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
