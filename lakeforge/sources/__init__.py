"""Readers and loaders: files, CSV, JSON documents and delivered trip files."""
