"""Readers and writers: catalog tables and tuple-text directories."""
