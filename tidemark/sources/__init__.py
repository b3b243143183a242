"""Readers for table folders, landing CSV batches and the bronze log."""
