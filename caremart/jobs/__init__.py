"""Batch jobs that modify a database. Each job publishes its changes atomically."""
