"""Tests for the corpus operators. All texts and URLs are synthetic."""
