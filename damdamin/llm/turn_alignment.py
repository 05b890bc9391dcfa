"""The cheapest edits that turn a chat's sequence of roles into a well-formed one.

Well-formed: nothing, or an optional system turn and then user and assistant in turn, the
assistant last.  Edits: keep a turn (0), give it to the user or the assistant (2), delete
it (3, the only choice for blank and repeated turns), insert an empty user or assistant
turn (2).  A cut-off turn that stays costs 1 more.

The roles are aligned with a well-formed sequence of each length that can still be
cheapest (Wagner-Fischer), within the band of the table that the best cost so far leaves
(Ukkonen).  Among equally cheap results, the audit that comes first in ASCII order wins:
the initials of Delete, Insert, Keep and Rerole, in order.

Long chats are aligned in stretches.  What a stretch costs depends on the chat around it
only through the role before it and the costs of going on from the role at its end, so the
result is that of one alignment.
"""

from __future__ import annotations

from functools import lru_cache

RE_ROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
STRETCH = 32
NEVER = 10**12

#: The last role so far ("" for none) by which the rest of a chat is judged.
LAST_ROLES = ("", "s", "u", "a")
#: Whether a chat may end there.
AT_THE_END = (0, NEVER, NEVER, 0)

#: Edits as they are stored, to audit letters: Inserted and re-roled turns name their new role.
LETTERS = str.maketrans({"U": "I", "A": "I", "d": "D", "k": "K", "u": "R", "a": "R"})


def wanted(last: str, length: int) -> list[str]:
    """The well-formed continuations of that length."""
    turns = "ua" * (length // 2 + 1)
    found = [turns[1:length + 1] if last == "u" else turns[:length]]
    return found + ["s" + turns[:length - 1]] if last == "" and length else found


def _shift_cost(shift: int) -> int:
    return INSERT * shift if shift > 0 else -DELETE * shift


def align(roles: str, faults: str, target: str, limit: int, at_end: bool) -> tuple[int, list[str]] | None:
    """Cost and edits (one string per turn: turns inserted before it, then its own edit) that
    make ``target`` of a stretch, or None above ``limit``.  Turns are inserted behind the last
    one only ``at_end`` of the chat."""
    n, m = len(roles), len(target)
    shifts = [k for k in range(-n, m + 1) if _shift_cost(k) + _shift_cost(m - n - k) <= limit]
    if not shifts:
        return None
    low, high = shifts[0], shifts[-1]
    rows = [[NEVER] * (m + 2) for _ in range(n + 1)]
    for j in range(m, max(0, n + low) - 1, -1):
        rows[n][j] = INSERT * (m - j) if at_end or j == m else NEVER
    for i in range(n - 1, -1, -1):
        row, below = rows[i], rows[i + 1]
        stays, extra = faults[i] not in "bd", CUT_OFF * (faults[i] == "t")
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            best = min(DELETE + below[j], INSERT + row[j + 1])
            if stays and j < m:
                if roles[i] == target[j]:
                    best = min(best, extra + below[j + 1])
                elif target[j] != "s":
                    best = min(best, RE_ROLE + extra + below[j + 1])
            row[j] = best
    if rows[0][0] > limit:
        return None
    edits, current, i, j = [], "", 0, 0
    while i < n or j < m:  # the first letter that keeps the cost: D, I, K, R
        cost = rows[i][j]
        if i < n and DELETE + rows[i + 1][j] == cost:
            current, i = current + "d", i + 1
        elif j < m and INSERT + rows[i][j + 1] == cost:
            current, j = current + target[j].upper(), j + 1
            continue
        else:
            current += "k" if roles[i] == target[j] else target[j]
            i, j = i + 1, j + 1
        edits.append(current)
        current = ""
    if current:
        edits[-1] += current
    return rows[0][0], edits


@lru_cache(maxsize=50_000)
def best_alignment(roles: str, faults: str, last: str, after: tuple, at_end: bool):
    """Cost, edits and the last role of the cheapest alignment of a stretch.  ``after``: what
    the rest of the chat costs, by the last role of the stretch."""
    gone = sum(f in "bd" for f in faults)
    stay = len(roles) - gone
    limit, best = DELETE * len(roles) + 2 * INSERT + max(c for c in after if c < NEVER), None
    for length in sorted(range(2 * len(roles) + 3), key=lambda x: abs(x - stay)):
        for target in wanted(last, length):
            end = target[-1:] or last
            rest = after[LAST_ROLES.index(end)]
            if DELETE * gone + _shift_cost(length - stay) + rest > limit:
                continue
            found = align(roles, faults, target, limit - rest, at_end)
            if found:
                cost, audit = found[0] + rest, "".join(found[1]).translate(LETTERS)
                if best is None or (cost, audit) < best[:2]:
                    best, limit = (cost, audit, found[1], end), cost
    return best


def repair(roles: str, faults: str, stretch: int = STRETCH) -> tuple[int, list[str]]:
    """Cost and edits for a whole chat.  ``roles``: s, u, a or another letter for each turn;
    ``faults``: b (blank), d (repeated), t (cut off) or another character."""
    begins = range(0, len(roles), stretch)
    after, before, aligned = AT_THE_END, 0, []
    for begin in reversed(begins):  # what each stretch and all behind it cost, by the role before it
        piece = roles[begin:begin + stretch], faults[begin:begin + stretch]
        base = min(after)
        before += base
        rest, at_end = tuple(min(c - base, NEVER) for c in after), begin == begins[-1]
        aligned.append({last: best_alignment(*piece, last, rest, at_end)
                        for last in (LAST_ROLES if begin else ("",))})
        after = tuple(aligned[-1][last][0] if last in aligned[-1] else NEVER for last in LAST_ROLES)
    edits, last = [], ""
    for found in reversed(aligned):
        _, _, more, last = found[last]
        edits += more
    return before + (after[0] if aligned else 0), edits
