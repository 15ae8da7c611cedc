"""Read-only jobs that validate the source feeds before they are loaded."""
