"""The published report: table bundle, headline metrics and chart data."""
