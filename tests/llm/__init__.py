"""Tests for the text operators. All texts, pages and conversations are synthetic."""
