"""Approximate jobs that use compact sketches where an exact result would shuffle every distinct value."""
