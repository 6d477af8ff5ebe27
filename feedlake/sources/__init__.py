"""Readers at the start of a job: tables, text files, topics, shards, Avro."""
