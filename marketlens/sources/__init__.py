"""Readers and writers: the traffic extract, airport registries, versioned tables, CSV."""
