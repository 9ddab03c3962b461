"""Dump readers and the master-table lake."""
