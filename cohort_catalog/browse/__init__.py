"""Catalogue browsing: nested views, menus, search and variable hierarchies."""
