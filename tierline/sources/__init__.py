"""Readers, writers and external-call sources."""
