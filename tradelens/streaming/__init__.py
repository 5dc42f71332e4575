"""Structured Streaming jobs over files arriving in a folder, restartable from
their checkpoint without losing or double counting rows."""
