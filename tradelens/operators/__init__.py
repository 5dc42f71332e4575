"""Reusable DataFrame operators: null filters and date ranges, size-checked
lookup joins with hot-key splitting, top-k, gap-filled trends, exact
distributed quantiles, duplicate counting and listing, table profiles."""
