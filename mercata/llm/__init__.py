"""Operators for preparing training text at scale: deduplication, filtering,
secret and personal-data scans, quality scoring, mixing and packing."""
