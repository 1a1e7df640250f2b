"""Column expressions: rounding, binning and lap-time parsing."""
