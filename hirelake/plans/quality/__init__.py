"""Jobs that detect and fix data quality issues in the stored tables."""
