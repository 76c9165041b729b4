"""Change history of reported values and company profiles, and point-in-time queries."""
