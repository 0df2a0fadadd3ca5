"""Readers: topics (Kafka or stored envelope folders), CSV/JSON/text files and
the product feed."""
