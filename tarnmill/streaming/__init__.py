"""Streaming jobs that incrementally update tables as files and rows arrive.

These jobs set no watermark, because events must be processed however late they arrive. Their
state therefore never expires, so it is stored in Parquet tables rather than on the executors.
"""
