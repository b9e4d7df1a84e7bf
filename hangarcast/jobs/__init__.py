"""Batch entry points. Each job writes only to named subdirectories of its output directory."""
