"""Readers for landed raw data: search-API JSON pages, listing-site HTML and detail pages."""
