"""Batch jobs that process the click table and the archived click topic."""
