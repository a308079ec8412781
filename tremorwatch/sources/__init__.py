"""Readers and writers: declared table schemas, ingestion jobs and model bundles."""
