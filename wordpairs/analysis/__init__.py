"""Audits, reports and analyses built on records, counts, scores and collocations."""
