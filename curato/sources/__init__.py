"""Readers for the bronze and silver layers, partition writers and the run-log sink."""
