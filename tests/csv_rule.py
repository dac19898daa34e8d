"""Sequential reference implementation of the state machine that splits CSV text into records."""

import re

_TRANSITIONS = {
    "start": {'"': "quoted", ",": "start", "": "plain"},
    "plain": {'"': "broken", ",": "start", "": "plain"},
    "quoted": {'"': "closed", ",": "quoted", "": "quoted"},
    "closed": {'"': "quoted", ",": "start", "": "broken"},
    "broken": {'"': "broken", ",": "broken", "": "broken"},
}


def split_csv_segments(content: str) -> list[tuple[int, int, str, str]]:
    """Return the 1-based start line, line count, status and text of each segment."""
    lines = re.findall(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", content)
    segments = []
    start_idx = 0
    while start_idx < len(lines):
        state = "start"
        for end_idx in range(start_idx, len(lines)):
            for character in (
                lines[end_idx]
                .rstrip("\r\n")
                .removeprefix("\ufeff" if end_idx == 0 else "")
            ):
                state = _TRANSITIONS[state][character if character in '",' else ""]
            if state != "quoted":
                break
        is_valid = state not in ("quoted", "broken")
        record_lines = (
            lines[start_idx : end_idx + 1] if is_valid else [lines[start_idx]]
        )
        record = "".join(record_lines).rstrip("\r\n")
        segments.append(
            (
                start_idx + 1,
                len(record_lines),
                "damaged" if not is_valid else "ok" if record else "blank",
                record,
            )
        )
        start_idx += len(record_lines)
    return segments
