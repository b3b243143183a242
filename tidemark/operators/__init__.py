"""Reusable DataFrame -> DataFrame operators driven by an entity spec."""
