"""Structured Streaming jobs.

Each job reads its ``source`` as a file stream, processes all available input, and stops.
Results and checkpoints are written to ``output``. When restarted with the same ``output``, after an
interruption or on a schedule, it resumes and counts each line exactly once. Without ``output`` it starts
afresh in a scratch folder. ``files_per_batch`` limits the micro-batch size; unless a job documents that it
depends on delivery order, neither ordering nor batching affects the final result.

``sql.py`` defines the expected final results in plain DuckDB SQL, and the tests compare the two.
"""
