"""Reusable DataFrame operators. They take column names, never collect data to the driver, and work on
tables; the stateless ones work on streams too."""
