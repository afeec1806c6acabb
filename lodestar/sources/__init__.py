"""Readers with declared schemas for the tables the operators consume."""
