"""Validation of a delivered table of scheduled insurance items against an independent rebuild.

Throughout, QA is the table rebuilt here from staging and DEV is the one another team delivers.
"""
