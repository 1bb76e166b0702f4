"""Structured Streaming jobs.

Every ``start_*`` function returns the running query. With ``every=None`` the query processes the
available data and stops; with a trigger interval such as ``"10 seconds"`` it keeps running. When
restarted on the same warehouse, it resumes from its checkpoint without losing or duplicating rows.
"""
