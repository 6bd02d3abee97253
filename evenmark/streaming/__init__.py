"""Structured Streaming jobs that keep stored tables up to date during the review season.

Entries may arrive weeks late, and dropping one would change a candidate's rank, so no job sets a watermark.
Each job produces the same final table regardless of input order, batch boundaries or duplicates.
"""
