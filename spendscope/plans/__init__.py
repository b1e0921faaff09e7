"""The refresh: slices, clean layer, star, marts, quality checks and run data."""
