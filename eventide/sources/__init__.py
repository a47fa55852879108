"""Readers for landed message logs, price files and broker feeds."""
