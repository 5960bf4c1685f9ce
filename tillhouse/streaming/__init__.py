"""Structured Streaming jobs. Each returns its started query and resumes from its checkpoint on restart.

By default a job processes all available data and stops. With ``every="1 minute"`` it keeps running at that interval.
"""
