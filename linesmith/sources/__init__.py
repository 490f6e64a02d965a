"""Readers for raw line tables and keyed Parquet records.

Each raw line reader *classifies* every line: ``outcome`` is 'header',
'valid' or 'rejected', ``reason`` names the first failed check of a rejected
line, and the typed columns are filled only for valid lines.  Typed tables
and quarantines are both selections of that one classification, so a line
can never be in both or in neither.
"""
