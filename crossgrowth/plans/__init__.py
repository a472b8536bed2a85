"""Composed plans: the full report, runnable jobs and table maintenance."""
