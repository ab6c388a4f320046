"""Readers and writers: device archives, the ping store, stop files and published results."""
