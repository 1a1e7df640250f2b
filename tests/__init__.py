"""Tests of the racemart library."""
