"""Jobs over a folder of tables, and the full readiness refresh."""
