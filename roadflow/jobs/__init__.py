"""Batch jobs that read from and write to storage.

All are safe to rerun after an interruption, except that publishing to a topic resends its messages.
"""
