"""Retail analytics on Spark: cleaning, marts, reports, quality checks and streams.

Start with :mod:`vitrine.jobs` (one function per job) or
:func:`vitrine.plans.refresh.refresh` (the scheduled rebuild).
"""

__version__ = "0.1.0"
