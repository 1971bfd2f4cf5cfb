"""Weekly warehouse labor productivity KPIs on Spark.

Sales facts, inter-site transfers, payroll files, timecard exports and goal files
become weekly and year-to-date KPIs per site and for the whole network: cases per
hour, sales per case, and raw, PTO-adjusted and fully loaded labor cost per case,
each compared with a plan or prior-year goal on a fiscal calendar.
"""

from sitekpi.config import DEFAULT_CONFIG, ReportConfig

__all__ = ["DEFAULT_CONFIG", "ReportConfig"]
