"""quarry: everyday data-science work as Spark jobs.

Every public operator takes and returns Spark DataFrames.  Heavy lifting
(scans, joins, grouping, windows, model fitting) runs on Spark; Python only
touches rows that are already reduced to one per group or per model.
"""

from quarry.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
