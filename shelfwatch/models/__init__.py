"""Models trained on the logs."""
