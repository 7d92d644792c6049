"""Jobs that modify a stored ledger.

Each job takes a ledger, an output directory and a ``run_id``. It persists its plan first, then
executes it step by step, writing each step exactly once. Runs are therefore idempotent:
resubmitting a ``run_id`` resumes an interrupted run and is a no-op for a completed one.
"""
