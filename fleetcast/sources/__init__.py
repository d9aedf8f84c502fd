"""Readers and writers: landed snapshot documents, CSV uploads, warehouse tables, model tables."""
