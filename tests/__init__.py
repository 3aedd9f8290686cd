"""Tests for the daybook package."""
