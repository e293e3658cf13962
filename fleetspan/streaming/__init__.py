"""Materialized views maintained by Structured Streaming.

Rows may arrive out of order and arbitrarily late, so no view uses a watermark. Each view stores its
tables and checkpoint in one folder; restarting it on that folder resumes from the checkpoint.
"""
