"""Settings shared by every operator.

All clock-dependent operators take an explicit ``now`` (a naive UTC
``datetime``) instead of reading the wall clock, so a cycle can be replayed
and gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The clock at which the bundled monitoring snapshot was taken.
DEFAULT_NOW = dt.datetime(2026, 11, 30, 19, 55, 0)


@dataclass(frozen=True)
class Policy:
    """Per-platform windows, reporting offsets and routing defaults."""

    # Minutes after a schedule slot during which the slot is polled.
    adf_window_minutes: int = 180
    databricks_window_minutes: int = 30
    # ADF runs are looked up among runs updated in the last two days.
    adf_lookback_days: int = 2
    # Databricks re-runs are looked for among the job's newest runs only.
    databricks_recheck_runs: int = 10
    # Reports use India time, UTC+05:30.
    report_offset_minutes: int = 330
    # Runs logged yesterday stay "active" for polling when they started at or
    # after 18:00, and count as "started" for the jobs report at 18:30.
    carry_over_poll_minute: int = 18 * 60
    carry_over_report_minute: int = 18 * 60 + 30
    # Reports cover history rows with as_of_date >= today - 7 days.
    history_days: int = 7
    # Owner routing defaults when no product row exists.
    default_cmdb_ci: str = "Enterprise Data & Analytics Operations - Prod"
    default_contact: str = "Data platform on-call"
    # Fixed fields of a ticket request.
    ticket_fields: dict = field(default_factory=lambda: {
        "caller_id": "automation_svc_account",
        "contact_type": "Chat",
        "category": "Software",
        "subcategory": "Applications",
        "business_service": "Data Engineering Operations-Service",
        "assignment_group": "CloudOps-DataEngineering-L2",
        "work_notes": "Created by automation",
        "urgency": "3 - low",
        "impact": "3 - low",
    })

    def window_minutes(self, platform: str) -> int:
        return self.adf_window_minutes if platform == "ADF" else self.databricks_window_minutes


DEFAULT_POLICY = Policy()
