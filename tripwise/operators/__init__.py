"""DataFrame operators shared by the reports.

``survey`` normalises survey rows and builds the per-person and per-vehicle-day
aggregates; ``thresholds`` turns conditional aggregates into one row per threshold;
``series`` reads energy series; ``scenarios`` evaluates electric-range sweeps.
"""
