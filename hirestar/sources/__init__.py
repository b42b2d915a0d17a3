"""Readers, conforming, sampling and sinks."""
