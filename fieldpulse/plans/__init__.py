"""End-to-end jobs: one lazily built plan per date range, and the runs that
validate and write it."""
