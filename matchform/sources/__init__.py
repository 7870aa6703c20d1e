"""Readers and writers for raw inputs, delivered files, exports, live tables and scratch space."""
