"""Tests for the library. All log lines, names and addresses they generate are synthetic."""
