"""Readers that turn landed data (CSV text lines, JSON API pages, polled feeds) into rows."""
