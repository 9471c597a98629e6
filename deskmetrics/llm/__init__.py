"""Operators for preparing text corpora: cleaning, duplicate removal, mixing and tokens."""
