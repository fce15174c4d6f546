"""Lazy DataFrame operators: cleaning, indicators, signals, audits, merges."""
