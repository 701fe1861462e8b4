"""Queries over tables (``students``, ``inputs``, ``titles``, ``feed``) and text-folder jobs (``jobs``)."""
