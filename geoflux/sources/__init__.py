"""Readers that turn stored files and documents into typed rows."""
