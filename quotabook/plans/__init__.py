"""Batch jobs that read a store, compose operators and publish a new store version."""
