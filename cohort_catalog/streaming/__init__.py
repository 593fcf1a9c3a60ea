"""Incremental ingestion of releases, facts and links, as an alternative to a nightly full reload."""
