"""Nightly pipeline stages, their transformations, and the jobs that publish their output."""
