"""Read input tables from files, a catalog or a SQL database, and enforce their declared schemas."""
