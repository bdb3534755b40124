"""Column helpers shared by the jobs (null-safe text, dates, ratios)."""

from rakbuku.functions import columns

__all__ = ["columns"]
