"""Lookups, snapshots and the batch jobs built from the operators."""
