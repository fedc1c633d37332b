"""millrace: retail, broker and device-sales analytics as Spark DataFrame jobs.

Sub-packages:
    sources    -- declared landing schemas, table stores, broker message decoding
    functions  -- column expressions (dates, text, rounding)
    operators  -- reusable table operators (dedupe, audits, ids, top-k, ledger fold, synthesis)
    plans      -- end-to-end jobs that compose the above into reports and marts
    streaming  -- Structured Streaming versions of the broker jobs
"""

__all__ = ["session"]
