"""Composite jobs: reports, staging, loading, refreshing and stored layouts."""
