"""Medallion layers: bronze holds the keyed tables as loaded, silver the cleaned hires, and gold the reports."""
