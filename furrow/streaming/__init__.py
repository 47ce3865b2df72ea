"""Structured Streaming jobs that incrementally update tables as source files arrive.

Each run processes all new files and then stops. Rerun with the same output directory to resume
from the checkpoint.
"""
