"""Readers for the seven shop tables."""

__all__ = []
