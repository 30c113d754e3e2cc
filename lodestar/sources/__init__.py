"""Readers for the project's inputs: text folders and JSON array deliveries."""
