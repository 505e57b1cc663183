"""Ride, weather and retail sales analytics not covered by the three marts."""
