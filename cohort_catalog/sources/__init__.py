"""Discover releases and read their nine source files from Parquet, an object store or CSV folders."""
