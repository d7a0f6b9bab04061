"""runwatch: monitoring of scheduled data jobs on Spark.

From job registries and feeds of upstream run observations, runwatch finds the
schedule slots that are due, matches them to runs, normalises statuses, errors
and parameters across two orchestrators (ADF pipelines and Databricks jobs),
maintains the live run table and the failure log, decides incidents and alerts,
heals failures fixed by a manual re-run, and reports durations, long runs and
daily trends.  Every step is a DataFrame operator; nothing is collected.
"""

from runwatch.config import DEFAULT_NOW, Policy

__all__ = ["DEFAULT_NOW", "Policy"]
