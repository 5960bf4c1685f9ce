"""Readers for incoming batches and input tables, and storage for tables and logs."""
