"""Hiring reports. Each hire is assigned to its UTC year and to the quarter of the month in its raw date string."""
