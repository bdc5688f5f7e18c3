"""End-to-end jobs over the clinical, survey and portal tables."""
