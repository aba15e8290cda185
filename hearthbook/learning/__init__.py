"""Machine learning models trained on the ledger, with persistence and evaluation on held-out months."""
