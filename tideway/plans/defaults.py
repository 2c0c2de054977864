"""Default arguments shared by several jobs."""

# Default search bounding box: the mid-latitudes of North America.
LAT_COORDS = (49.0, 25.0)
LON_COORDS = (-125.0, -67.0)

# Cutoff timestamp for the initial load in jobs that update a store in two loads.
FIRST_LOAD_UNTIL = "2024-11-10 00:00"
