"""Fault injection for testing the detection of corrupted holdings exports."""

import random
from collections import defaultdict
from itertools import cycle

from tests.builders import TICKER

FAULTS = ["one sheet lost", "one sheet left", "cut", "swapped"]

# A lost sheet with fewer than two tickers has its own label because it is indistinguishable from an ordinary sale.
SMALL_SHEET_LOST = "small sheet lost"


def inject_faults(
    sheet_rows: list[dict], share: float, seed: int
) -> tuple[list[dict], dict[tuple, str]]:
    """Corrupt the latest export of a fraction of portfolios. Return all rows and the fault per corrupted export.

    Only exports with a previous export and more than one sheet are eligible.
    """
    rng = random.Random(seed)
    exports = defaultdict(list)
    for row in sorted(
        sheet_rows,
        key=lambda row: (row["portfolio_id"], row["export_date"], row["row_no"]),
    ):
        exports[row["portfolio_id"], row["export_date"]].append(row)
    latest_keys = dict(list(exports)).items() - dict(reversed(exports)).items()
    eligible = sorted(
        key for key in latest_keys if len({row["sheet"] for row in exports[key]}) > 1
    )

    injected_faults = dict(
        zip(rng.sample(eligible, int(share * len(eligible))), cycle(FAULTS))
    )
    originals = dict(exports)
    for key, fault in injected_faults.items():
        rows = originals[key]
        first_row_by_sheet = {row["sheet"]: row for row in reversed(rows)}
        sheet, other_key = rng.choice(sorted(first_row_by_sheet)), rng.choice(
            [k for k in eligible if k != key]
        )
        exports[key] = {
            "one sheet lost": [row for row in rows if row["sheet"] != sheet],
            "one sheet left": [row for row in rows if row["sheet"] == sheet],
            "cut": list(first_row_by_sheet.values()),
            "swapped": [
                row | {"portfolio_id": key[0], "export_date": key[1]}
                for row in originals[other_key]
            ],
        }[fault]
        tickers = {
            dict(row["cells"]).get(TICKER) for row in rows if row["sheet"] == sheet
        } - {None}
        if fault == "one sheet lost" and len(tickers) < 2:
            injected_faults[key] = SMALL_SHEET_LOST
    return [row for rows in exports.values() for row in rows], injected_faults
