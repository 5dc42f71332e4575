"""Column expressions: whole days and calendar periods of zone-less
timestamps, strict and lenient parsing, compact labels, RFM bins and
segments, hexagon cells. All built-in Spark expressions."""
