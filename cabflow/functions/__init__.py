"""Column expressions shared by the jobs; all run JVM-side inside codegen."""

from cabflow.functions.money import exact_sum
from cabflow.functions.timeparts import (hour_start, month_start, on_day,
                                         whole_minutes_between)

__all__ = ["exact_sum", "hour_start", "month_start", "on_day",
           "whole_minutes_between"]
