"""sitelab: Spark jobs for environmental sampling data.

The package reads a laboratory database's tables (sites, areas, sampling
locations, coordinates, field samples, lab tests, results, field readings and
delivery loads), normalises their codes once, and builds data-integrity checks,
delivery summaries, validation reports, screening tables and exports on top of
them with Spark's DataFrame API.  Every report returns a DataFrame and no
report rows are collected to the Spark driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
