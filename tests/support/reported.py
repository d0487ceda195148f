"""Expected change log, report and outbox contents for a set of snapshots, computed in plain Python."""

from collections import defaultdict
from pathlib import Path

from flatledger.schema import COMPARISON_KEY
from tests.support import by_hand


def expected_reports(snapshots: dict, new_snapshot_keys) -> dict:
    """Return (previous date by feed, sorted changes) per search and date for the snapshots in `new_snapshot_keys`."""
    reports = defaultdict(lambda: ({}, []))
    for search_id, feed, day in new_snapshot_keys:
        if previous_date := by_hand.get_previous_snapshot_date(
            snapshots, search_id, feed, day
        ):
            dates, changes = reports[search_id, day]
            dates[feed], comparison_key = previous_date, dict(
                zip(COMPARISON_KEY, [search_id, feed, day, previous_date])
            )
            feed_changes = by_hand.diff_snapshots(
                snapshots[search_id, feed, day],
                snapshots[search_id, feed, previous_date],
            )
            changes += [comparison_key | change for change in feed_changes]
    return {
        report_key: (dates, by_hand.sort_in_report_order(changes))
        for report_key, (dates, changes) in reports.items()
    }
