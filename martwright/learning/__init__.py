"""Models fitted to ride data: demand, distance, outliers, zone flow and zone clusters."""
