"""Column-expression helpers: cleaning, binning, code tables, time parsing, text."""
