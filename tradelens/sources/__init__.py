"""Inputs and outputs: declared schemas, reading raw tables by column name,
and headed text (CSV) reading and writing."""
