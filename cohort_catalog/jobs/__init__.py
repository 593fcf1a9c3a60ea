"""The nightly refresh and its three stages: download, transform and upload."""
