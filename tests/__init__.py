"""Tests for the idlewatch library."""
