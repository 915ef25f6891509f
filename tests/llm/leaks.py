"""Brute-force leak detection that aligns every item with every text at every offset. Assumes single-word slots."""

import re

from lotwise.llm.templates import UNIT_NAMES


def tokenize_template(text: str, with_names: bool) -> list[tuple[str, str]]:
    """Tokenize text into `(kind, value)` pairs."""

    def classify_token(word):
        if word.isdigit():
            return "number"
        return (
            "unit"
            if word in UNIT_NAMES.split()
            else "name" if with_names and word.istitle() else "word"
        )

    return [(classify_token(word), word.lower()) for word in re.findall(r"\w+", text)]


def shape(window: list[tuple]) -> tuple:
    """Return a window's match key. Slot values are masked unless the window is too short or has too many slots."""
    exact_only = len(window) < 5 or 4 * sum(
        kind != "word" for kind, _ in window
    ) > 3 * len(window)
    return tuple(
        (kind, value if exact_only or kind == "word" else None)
        for kind, value in window
    )


def score_alignment(
    item: list[tuple], text: list[tuple], offset: int, starts: list[int], size: int
) -> tuple[str | None, float]:
    """Return the match kind and coverage of the alignment in which the item's windows at `starts` match."""
    matched = {pos for start in starts for pos in range(start, start + size)}
    exact_starts = [
        start
        for start in starts
        if item[start : start + size] == text[start + offset : start + offset + size]
    ]
    unchanged = {pos for start in exact_starts for pos in range(start, start + size)}
    substitutions = {
        (*item[pos], text[pos + offset][1]) for pos in matched if item[pos][0] != "word"
    }
    names = [new for kind, _, new in substitutions if kind == "name"]
    is_consistent = len(substitutions) == len(
        {old for _, old, _ in substitutions}
    ) and len(names) == len(set(names))
    min_tokens = min(len(item), 13)
    coverage = len(matched) / len(item)
    if (
        len(matched) >= min_tokens
        and coverage >= 0.5
        and is_consistent
        and unchanged != matched
    ):
        return "reparameterised", coverage
    return "copied" if len(unchanged) >= min_tokens else None, coverage


def find_best_match(text: str, items: list[tuple[int, str]]) -> tuple:
    """Return `item_id, match_kind, coverage` for the highest-coverage match, or all None if nothing matches."""
    matches = []
    for with_names in (True, False):
        tokens, window_index = tokenize_template(text, with_names), {}
        for size in range(1, 9):
            for pos in range(len(tokens) - size + 1):
                window_index.setdefault(shape(tokens[pos : pos + size]), []).append(pos)
        for item_id, item in (
            (item_id, tokenize_template(item, with_names)) for item_id, item in items
        ):
            size, starts_by_offset = min(len(item), 8), {}
            for start in range(len(item) - size + 1):
                for pos in window_index.get(shape(item[start : start + size]), ()):
                    starts_by_offset.setdefault(pos - start, []).append(start)
            scores = (
                score_alignment(item, tokens, offset, starts, size)
                for offset, starts in starts_by_offset.items()
            )
            matches += [(item_id, kind, coverage) for kind, coverage in scores if kind]
    return min(
        matches, key=lambda match: (-match[2], match), default=(None, None, None)
    )
