"""Structured Streaming jobs that incrementally update tables as source files arrive.

Each job processes the available files, stops, and returns its output table. When rerun with the
same warehouse folder, it resumes from its checkpoint. No job uses a watermark: rows can arrive
weeks late and must not be dropped, so results are independent of input order and batching.
"""
