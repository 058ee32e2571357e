"""Tiffin: a food-delivery warehouse on Spark, from raw orders to restaurant and courier payouts."""

__version__ = "0.1.0"
