"""Reading source tables, ingesting delivered files and publishing results."""
