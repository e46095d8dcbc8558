"""Tests for the hearthbook library."""
