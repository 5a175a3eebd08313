"""Tests for the text operators. All texts, pages and URLs used in them are synthetic."""
