"""Structured Streaming jobs: landed files, history rows and chat turns as they arrive.

Every job runs with a checkpoint below the session's checkpoint folder and an
``availableNow`` trigger (process what has arrived, then stop), so a restart resumes
from the last committed micro-batch.
"""
