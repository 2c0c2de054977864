"""DataFrame patterns that keep tasks balanced when data is skewed toward one station, series or request."""
