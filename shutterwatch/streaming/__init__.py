"""Fault-tolerant streaming tables that update incrementally and can recover from interruption at any point."""
