"""Sinks: text lines, table upsert and transactional append with offsets."""
