"""Column expressions used across the jobs; all run inside the JVM."""

from txrisk.functions.timeparts import hour_utc, month_utc, time_of_day, utc_date
from txrisk.functions.uniform import poisson1_count, uniform
from txrisk.functions.student import student_t_two_sided_p

__all__ = [
    "hour_utc",
    "month_utc",
    "poisson1_count",
    "student_t_two_sided_p",
    "time_of_day",
    "uniform",
    "utc_date",
]
