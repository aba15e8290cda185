"""Bookkeeping: running balances from transactions, holdings valuation and budget allocation."""
