"""Runnable jobs: each takes a session and the folder of input tables and
returns the result as a DataFrame (``writers`` persist them)."""
