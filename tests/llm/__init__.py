"""Tests for the text operators. All texts, identifiers and insults in this package are synthetic."""
