"""Analytical reports and dashboard datasets built on the fact table and company dimension."""
