"""Readers for the raw tables and the formats they carry."""
