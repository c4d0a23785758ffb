"""Catalog-wide queries: each reads the store's tables from a root folder and runs
one plan over every matrix, job, request or directory at once."""
