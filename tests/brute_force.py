"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Iterable


def find_components(edges: Iterable[tuple]) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        curr_row = [i]
        for j, right_char in enumerate(right, start=1):
            curr_row.append(
                min(
                    prev_row[j] + 1,
                    curr_row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def nearest_name(name: str, candidates: Iterable[str], max_distance: int) -> tuple:
    normalized = name.strip(" ").upper()
    distance, nearest = min(
        (edit_distance(normalized, other.strip(" ").upper()), other)
        for other in candidates
    )
    return (nearest, distance) if distance <= max_distance else (None, None)


def parse_csv_strict(line: str) -> list[str] | None:
    """Parse a CSV line into unquoted fields, or return None if the quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state != "bare":
            fields[-1] += char if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "bare"
    return None if state == "quoted" else fields
