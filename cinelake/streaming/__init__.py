"""Structured Streaming jobs over the rating change feed and raw rating arrivals.

Sources are directories where feed or rating files land; every query keeps
its progress in a checkpoint folder, so a stopped query resumes where it
committed and neither loses nor repeats input.
"""
