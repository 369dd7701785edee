"""Relational building blocks of the jobs: windows, rankings, joins, detectors,
patterns, running aggregates and skew-safe ordered scans.

Every operator takes and returns DataFrames and names its columns explicitly;
none collects data to the driver.
"""
