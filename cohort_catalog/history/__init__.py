"""Change tracking across releases, preserving history that the nightly full refresh would overwrite."""
