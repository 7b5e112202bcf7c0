"""Similarity search over knowledge notes and past cases for explanation requests."""
