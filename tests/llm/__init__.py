"""Tests for the corpus operators. All texts, labels and URLs in them are synthetic."""
