"""Streaming jobs that incrementally update warehouse tables as raw files arrive.

Late data is never dropped, so there are no watermarks. The cost of a micro-batch still depends only on its size.
Per-customer state is kept in the RocksDB state store. The order history is stored in Parquet, sorted by ID
block, and each micro-batch reads only the blocks that can match its join keys.

By default, a job processes all available files, stops, and returns its table, which is empty if no files have arrived.
A rerun with the same ``warehouse_dir`` resumes from the checkpoint. With ``every``, it keeps running at that interval.
"""
