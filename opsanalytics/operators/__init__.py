"""Reusable relational building blocks: latest row per key, counter differencing,
weekday-by-hour baselines, grouping-set rollups, pivots and graph closure."""
