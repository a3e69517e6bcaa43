"""Streaming versions of the batch jobs.

The jobs use no watermarks, because the referral program honours orders and payments however late
they arrive. Results do not depend on batch boundaries, arrival order, duplicate rows or restarts.
"""
