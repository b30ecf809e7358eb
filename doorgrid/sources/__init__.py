"""Utilities for reading inputs, materializing intermediate results and publishing outputs."""
