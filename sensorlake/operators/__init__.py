"""DataFrame-to-DataFrame building blocks: window statistics and exact
medians, stored partials, dimension versions, consecutive-value scans,
consumer offsets, lateness, micro-batch replay and window functions."""
