"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation."""

from civitas.functions.text import (integer_or_null, is_integer_text,
                                    recode, trim_spaces)
from civitas.functions.timefmt import (day_text, epoch_seconds, hour_of, log_timestamp,
                                       wall_clock_timestamp)

__all__ = [
    "day_text", "epoch_seconds", "hour_of", "integer_or_null", "is_integer_text",
    "log_timestamp", "recode", "trim_spaces", "wall_clock_timestamp",
]
