"""Readers for the ledger's inputs: typed tables, CSV exports and topics."""
