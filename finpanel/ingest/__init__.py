"""Parse provider data (JSON payloads, a cell feed, CSV files) into typed rows."""
