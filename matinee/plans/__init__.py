"""End-to-end jobs. Each reads tables, applies operators and overwrites or upserts its outputs."""
