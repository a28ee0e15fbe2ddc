"""Early-voting reports, audits and models as Spark jobs."""

from earlytally.config import Codes, Cycle, ReportSettings
from earlytally.plans.reports.refresh import refresh
from earlytally.plans.season import Season

__all__ = ["Codes", "Cycle", "ReportSettings", "Season", "refresh"]
