"""Readers and writers at the edges of the pipeline: tables, the topic and the lake."""
