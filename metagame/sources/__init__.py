"""Readers and writers: raw tables, tournament documents as JSON, and the page store."""
