"""Structured Streaming jobs that update tables incrementally as records and files arrive.

Records can arrive years late and must not be dropped, so no job uses a watermark. Every job produces
the same final table regardless of batch boundaries or order, and tolerates restarts and replayed
batches.
"""
