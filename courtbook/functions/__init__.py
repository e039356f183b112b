"""Column expressions shared by the jobs. All run inside the JVM."""

from courtbook.functions.text import clean_text, nfc
from courtbook.functions.clock import clock_seconds, period_number, time_label, elapsed_seconds
from courtbook.functions.labels import shooting_label, shooting_rate

__all__ = ["clean_text", "nfc", "clock_seconds", "period_number", "time_label",
           "elapsed_seconds", "shooting_label", "shooting_rate"]
