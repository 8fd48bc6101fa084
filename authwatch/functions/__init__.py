"""Schemas, constants and column expressions shared by the operators."""
