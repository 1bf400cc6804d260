"""Readers for the register, the EV catalog and the request table."""
