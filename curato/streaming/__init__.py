"""Curation driven by a stream of raw deliveries."""
