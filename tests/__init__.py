"""Tests for the library. All events they generate are synthetic."""
