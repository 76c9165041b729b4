"""Batch jobs. Each reads and validates its inputs, then publishes one release of datasets."""
