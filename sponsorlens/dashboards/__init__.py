"""Datasets for the five dashboard pages, one module per page.

Sums ignore nulls and are null for empty input. Ratios are rounded exactly, half away from zero, and
are null when the denominator is zero. Where a metric's conventional name is misleading, its
docstring explains what it measures.
"""
