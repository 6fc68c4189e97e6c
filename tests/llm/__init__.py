"""Tests for the corpus operators. All texts, URLs and conversations are synthetic."""
