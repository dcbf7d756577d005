"""Column-level building blocks: time, money and JSON decoding."""
