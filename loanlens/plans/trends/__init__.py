"""Investigation-book analyses: rankings, percentiles, drivers, vintages, seasonality and concentration."""
