"""Structured Streaming jobs that keep the ``live`` layer's tables up to date.

Rows may be late, duplicated or out of order. No watermark is used, since dropping late rows would
lose payouts. Instead, each table stores row versions and every batch is compared against them.
This also makes batch replay idempotent.
"""
