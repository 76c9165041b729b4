"""Peer benchmarks and groupings for comparing companies."""
