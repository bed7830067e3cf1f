"""Typed reads of the input tables and of the stored product."""
