"""Analyses that go beyond the ten standard reports."""
