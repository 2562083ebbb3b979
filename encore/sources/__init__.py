"""Readers and writers: raw inputs, JSON files, raw text lines and warehouse tables."""
