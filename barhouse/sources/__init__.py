"""Readers that parse staged tables, vendor files and API replies into typed rows."""
