"""Company trend analysis across calendar years."""
