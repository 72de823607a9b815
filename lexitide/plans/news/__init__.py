"""Batch jobs for news event exports."""
