"""Text corpus preparation for language model training: cleaning, scoring, deduplication, search and packing.

Row-wise operators return their input with the result columns added. An input column with the same
name as a result column is overwritten, all others pass through, and duplicate rows get identical
results. Cross-row operators return new DataFrames with their own schemas.
"""
