"""Lightweight models for curators and analysts: variable section classification and follow-up prediction."""
