"""Preparation of language-model training text: scans, de-duplication,
mixing, packing and web archives, as Spark jobs over a documents table."""

from rigwatch.session import ship_code_to_workers

ship_code_to_workers()
