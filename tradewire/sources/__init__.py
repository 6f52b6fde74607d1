"""Readers for the stored tables, captured frames and topic records, batch and streaming."""
